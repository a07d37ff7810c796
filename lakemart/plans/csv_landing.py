"""Daily CSV drops loaded through all layers.

A drop is a set of folders, one per table, of headered CSV files without declared types. Types are
inferred from the values of each drop, so a column can look like a number one day and like text
the next. Bronze keeps one schema per table: a drop is read with the types known so far, and where
these don't hold its values, the column is widened and the earlier days are rewritten once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.cleaning import LOAD_COLUMN, strip_audit
from lakemart.operators.reconcile import union_all
from lakemart.plans import marketplace
from lakemart.plans.layers import Lake, run_concurrently
from lakemart.sources.files import csv_scan_strings, value_types
from lakemart.sources.tables import MARKETPLACE_TABLES

# Pairs of types that a wider type than text can hold.
WIDER = {frozenset(("bigint", "double")): "double", frozenset(("date", "timestamp_ntz")): "timestamp_ntz"}

# Columns of the order-detail fact that aren't text.
FACT_TYPES = {
    "order_date": "timestamp_ntz", "updated_at": "timestamp_ntz", "shipping_limit_date": "timestamp_ntz",
    "review_creation_date": "timestamp_ntz", "review_answer_timestamp": "timestamp_ntz",
    "order_item_id": "int", "quantity": "int", "weight_g": "int", "seller_zip_code_prefix": "int",
    "customer_zip_code_prefix": "int", "geolocation_zip_code_prefix": "int", "review_score": "int",
    "payment_sequential": "int", "payment_installments": "int",
    "unit_price": "double", "total_price": "double", "freight_value": "double", "price": "double",
    "geolocation_lat": "double", "geolocation_lng": "double", "payment_value": "double",
}


def common_type(known: str, found: str) -> str:
    """The narrowest type that holds values of both; text holds everything."""
    return known if known == found else WIDER.get(frozenset((known, found)), "string")


def reconciled_types(text: DataFrame, stored: DataFrame | None) -> dict[str, str]:
    """The types of a table's columns after a drop whose columns are ``text``.

    Columns without values, in the drop or in the stored table, take the other side's type. Columns
    that only one side has are kept.
    """
    found = value_types(text, without_values=None)
    types = {} if stored is None else {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    for name, kind in found.items():
        known = types.get(name)
        if kind is None or known == kind:
            types[name] = known or "string"
        elif known is None or known == "string" and stored.where(F.col(name).isNotNull()).isEmpty():
            types[name] = kind
        else:
            types[name] = common_type(known, kind)
    return types


def land_csv(lake: Lake, path: str, table: str, load_date: dt.date | str) -> DataFrame:
    """Land one CSV folder as a load of a bronze table; loading a day again replaces that day.

    Returns table_name, rows_loaded and load_date.
    """
    text = csv_scan_strings(lake.spark, path)
    stored = lake.read("bronze", table).drop(LOAD_COLUMN) if lake.exists("bronze", table) else None
    types = reconciled_types(text, stored)
    if stored is not None and types != {f.name: f.dataType.simpleString() for f in stored.schema.fields}:
        days = lake.read("bronze", table)
        widened = [(F.col(c) if c in stored.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()]
        lake.replace(days.select(*widened, LOAD_COLUMN), "bronze", table, LOAD_COLUMN)
    typed = text.select(*[(F.col(f"`{c}`") if c in text.columns else F.lit(None)).cast(kind).alias(c)
                          for c, kind in types.items()])
    return lake.bronze_ingest({table: typed}, load_date)


def load_drop(lake: Lake, folder: str, load_date: dt.date | str, tables: tuple[str, ...] = MARKETPLACE_TABLES) -> DataFrame:
    """Take one drop (a CSV folder per table under ``folder``) through bronze and silver; report the loaded rows."""
    lake.create_layers()
    now = f"{load_date} 00:00:00"

    def load(table: str) -> DataFrame:
        report = land_csv(lake, f"{folder}/{table}", table, load_date)
        lake.upsert(strip_audit(lake.read("bronze", table).where(F.col(LOAD_COLUMN) == F.lit(str(load_date)).cast("date"))),
                    "silver", table, now=now)
        return report

    return union_all(list(run_concurrently({t: (lambda t=t: load(t)) for t in tables}).values()))


class SilverTables(Mapping):
    """The silver tables of a lake by name, as item or attribute, without their stamps."""

    def __init__(self, lake: Lake, tables: tuple[str, ...] = MARKETPLACE_TABLES):
        self._lake, self._tables = lake, tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(name)
        return strip_audit(self._lake.read("silver", name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def marketplace_drops_to_gold(lake: Lake, drops: Mapping[str, str]) -> DataFrame:
    """Load daily marketplace drops in order of their dates, then replace the gold order-detail fact.

    ``drops`` maps load dates to folders. A value that a fact column can't hold, because the files gave
    text for a number, counts as missing. Returns the stored fact.
    """
    for load_date, folder in sorted(drops.items()):
        load_drop(lake, folder, load_date).collect()
    fact = marketplace.order_details(SilverTables(lake))
    fact = fact.select(*[F.col(c).try_cast(FACT_TYPES.get(c, "string")).alias(c) for c in fact.columns]).na.drop()
    return lake.write_gold(fact, "order_details")
