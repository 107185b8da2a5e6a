"""Incremental, watermark-driven ingestion of CRM contact records on Spark.

Sub-packages:

* ``functions``  column expressions: time text, JSON, label normalisation
* ``sources``    table loading, search request bodies, the retrying fetcher,
                 the parallel cursor-chain scan
* ``operators``  DataFrame -> DataFrame operators over records, pages,
                 versions and transport logs
* ``sinks``      the partitioned JSON landing zone, envelopes, manifest and
                 run ledger
* ``plans``      whole jobs: incremental runs, audits and reports that read
                 the feed tables
* ``streaming``  the change-feed stream source and streaming jobs
"""

from feedline.layout import CONTACT_PROPERTIES, PAGE_SIZE, SOURCE_LABEL

__all__ = ["CONTACT_PROPERTIES", "PAGE_SIZE", "SOURCE_LABEL"]
