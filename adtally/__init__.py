"""adtally: an advertising-revenue ledger built on Spark DataFrames.

The ledger folds raw ad events and late-arriving third-party revenue reports
into one fact table at a fixed grain (see :data:`adtally.sources.schemas.GRAIN`):

* hourly rows rolled up from ad events with estimated revenue,
* daily rows loaded from the SSP report (external inventory) and from
  content-syndication revenue,
* estimated revenue replaced by actual per-impression prices from the ad
  server's data transfer, and by demand-partner reported revenue spread over
  ledger rows by their share of events.

Every step is a ``DataFrame -> DataFrame`` transform; I/O sits at the edges
(:mod:`adtally.sources`), composed runs live in :mod:`adtally.plans` and the
streaming forms in :mod:`adtally.streaming`.
"""

__version__ = "0.1.0"
