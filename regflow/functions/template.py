"""Request templates: numbered filters joined by ``&`` (AND, binds tighter), ``|`` (OR) and
parentheses, for example ``1 | (2 & 3)``. There is no NOT.

Plain Python with no Spark dependency, so Python workers can run it inside an Arrow-batched UDF.
"""

from __future__ import annotations

import re

_TEMPLATE_TOKEN = re.compile(r"\s*(?:(\d+)|([()&|]))")
_TEMPLATE_CHARS = re.compile(r"[0-9 ()&|]*")
_GREATEST_ID = 2**31 - 1

# Operators among the steps of a template; filter ids are never negative.
AND = -1
OR = -2
_OPERATORS = {"&": AND, "|": OR}


class TemplateError(ValueError):
    """A template that cannot be read."""


def template_steps(template: str | None) -> list[int]:
    """Read a template into postfix order: filter ids, each operator after its two operands.

    ``1 | (2 & 3)`` gives ``[1, 2, 3, AND, OR]``, as long as the template itself however it is
    nested. An empty template gives ``[]``. Raises
    :class:`TemplateError` for characters other than digits, space, parentheses, ``&`` and
    ``|``, for unbalanced parentheses, and for two ids or two operators side by side.
    """
    text = template or ""
    if not _TEMPLATE_CHARS.fullmatch(text):
        bad = sorted({ch for ch in text if not re.match(r"[0-9 ()&|]", ch)})
        raise TemplateError(f"illegal template characters: {''.join(bad)!r}")
    tokens: list[str] = []
    pos = 0
    while pos < len(text):
        if text[pos:].strip() == "":
            break
        m = _TEMPLATE_TOKEN.match(text, pos)
        if not m:
            raise TemplateError(f"cannot read template at {pos}")
        tokens.append(m.group(1) or m.group(2))
        pos = m.end()
    if not tokens:
        return []

    # Operators wait on a stack until their right operand is complete, so nesting may be as deep as
    # the text is long.
    steps: list[int] = []
    waiting: list[str] = []

    wants_operand = True
    for token in tokens:
        if wants_operand:
            if token.isdigit():
                if int(token) > _GREATEST_ID:
                    raise TemplateError(f"no filter can have the id {token}")
                steps.append(int(token))
                wants_operand = False
            elif token == "(":
                waiting.append(token)
            else:
                raise TemplateError(f"unexpected {token!r} where a filter id is expected")
        elif token in ("&", "|"):
            while waiting and (waiting[-1] == "&" or waiting[-1] == token):
                steps.append(_OPERATORS[waiting.pop()])
            waiting.append(token)
            wants_operand = True
        elif token == ")":
            while waiting and waiting[-1] != "(":
                steps.append(_OPERATORS[waiting.pop()])
            if not waiting:
                raise TemplateError("unbalanced parentheses")
            waiting.pop()
        else:
            raise TemplateError(f"unexpected {token!r} after a complete expression")
    if wants_operand:
        raise TemplateError("template ends where a filter id is expected")
    while waiting:
        if waiting[-1] == "(":
            raise TemplateError("unbalanced parentheses")
        steps.append(_OPERATORS[waiting.pop()])
    return steps


def template_ids(template: str | None) -> set[int]:
    return {step for step in template_steps(template) if step >= 0}


def steps_frame(templates):
    """Vectorised :func:`template_steps` over a pandas Series: columns ``steps`` and ``error``."""
    import pandas as pd

    steps, errors = [], []
    for t in templates:
        try:
            steps.append(template_steps(t))
            errors.append(None)
        except TemplateError as exc:
            steps.append(None)
            errors.append(str(exc))
    return pd.DataFrame({"steps": steps, "error": errors})
