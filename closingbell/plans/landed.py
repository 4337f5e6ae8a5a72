"""The bars table brought up to date from everything that has landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from closingbell import schemas
from closingbell.operators import landed as ol
from closingbell.operators import prices
from closingbell.operators.timeline import priced_winners
from closingbell.sources.responses import fetch_order
from closingbell.sources.tables import save_new_version, stage


@dataclass(frozen=True)
class Loaded:
    """What a load leaves: the new tables, and the responses it could not store."""

    bars: DataFrame
    splits: DataFrame
    not_stored: DataFrame


def load_landed_prices(bars: DataFrame, splits: DataFrame, responses: DataFrame) -> Loaded:
    """Apply histories, bulk days and split lists in the order they were fetched, the later one winning.

    Every response sees the table as the ones before it left it: a bulk day takes its previous closes
    from histories loaded earlier, and the other way round a later history replaces bulk bars. Failed
    responses and histories without usable splits change nothing and are returned.
    """
    landed = stage(ol.landed_records(responses), "landed_records")
    heads = stage(ol.response_heads(landed), "landed_heads")
    order = fetch_order("pos")
    new_splits = save_new_version(prices.splits_upsert(splits, stage(ol.split_rows(landed, order), "landed_splits")), "splits")
    versions = stage(ol.price_versions(ol.let_in(landed, heads), fetch_order(), order), "landed_versions")
    incoming = stage(priced_winners(bars, versions, stage).select(*schemas.BARS.fieldNames()), "landed_bars")
    return Loaded(save_new_version(prices.bars_upsert(bars, incoming), "bars"), new_splits, ol.not_stored(heads))
