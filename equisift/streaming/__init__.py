"""Incremental maintenance of the daily-close, weekly-close and exclusion tables.

Each maintained table is derived from an append-only log by an idempotent reduction
(latest delivery wins; edits apply in edit-time order), so replaying a batch after a
failure, or receiving rows in any order or batch size, gives the same tables.  Structured
Streaming drives the batches (``foreachBatch`` with a checkpoint); the same stores also
serve one-off batch loads.
"""

from equisift.streaming.bars import PriceBarStore, stream_price_bars
from equisift.streaming.edits import ExclusionStore, stream_exclusion_edits

__all__ = ["PriceBarStore", "stream_price_bars", "ExclusionStore", "stream_exclusion_edits"]
