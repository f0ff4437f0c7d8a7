"""regflow: Spark jobs for an attribute register stored as rows and for the messages that query it.

The register keeps properties, buildings, installed fire-safety assets and the assets'
attributes as one row per value (entity-attribute-value). The jobs in this package

* read and decode the attribute values and pivot them into one wide table per asset type,
* run declarative JSON requests (numbered filters joined by a template) against named datasets,
* reload an hours table one month at a time from fetched timesheet pages,
* unwrap, transcode, repair and route JSON and XML message envelopes, in batch or as streams.

Every public function takes and returns DataFrames (or paths), so it runs unchanged on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
