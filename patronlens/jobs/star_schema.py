"""Star schema for purchases: daily sales facts with customer, product and country dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl2

from patronlens.functions.money import MONEY, line_amount
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import with_global_row_number
from patronlens.schemas import PURCHASES_SCHEMA
from patronlens.sources.batch_tables import AppendTable, KeyedTable
from patronlens.workspace import materialize

# Maps each dimension's surrogate key to its natural key column in the purchase data.
DIMENSIONS = {
    "customer_key": "customer_id",
    "product_key": "stock_code",
    "country_key": "country",
}
NULL_KEY = 0

_GRAIN = ["sale_date", *DIMENSIONS]
_MEASURES = {"line_count": "bigint", "units": "bigint", "amount": MONEY}


@dataclass(frozen=True)
class SalesStar:
    """The sales fact table and its three dimension tables, stored under `location`.

    Each dimension has one row per natural key. Null maps to surrogate key 0; other values get
    sequential keys starting at 1 when first loaded. Assigned keys never change.
    """

    spark: SparkSession
    location: str

    def dimension(self, key: str) -> AppendTable:
        """Return the dimension table for a surrogate key in `DIMENSIONS`."""
        field = PURCHASES_SCHEMA[DIMENSIONS[key]]
        schema = f"{key} bigint, {field.name} {field.dataType.simpleString()}"
        return AppendTable(
            self.spark, f"{self.location}/{key.removesuffix('_key')}", schema
        )

    def facts(self) -> KeyedTable:
        """Return the fact table of purchase line totals by day, customer, product and country."""
        columns = (
            {"sale_date": "date"} | dict.fromkeys(DIMENSIONS, "bigint") | _MEASURES
        )
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return KeyedTable(
            self.spark, f"{self.location}/sales", schema, _GRAIN, day="sale_date"
        )

    def load(self, purchases: DataFrame, batch: str) -> None:
        """Load purchase lines, including late-arriving ones. Idempotent per `batch` name.

        Facts are written last, and only if every foreign key matches exactly one dimension row.
        """
        fact_table = self.facts()
        if fact_table.holds(batch):
            return
        sale_date = col("invoice_date").cast("date").alias("sale_date")
        totals = batch_facts = materialize(
            purchases.groupBy(sale_date, *DIMENSIONS.values()).agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.sum(line_amount()).alias("amount"),
            )
        )
        for key, natural_key in DIMENSIONS.items():
            self._add_new_values(key, totals, batch)
            batch_facts = Lookup.of(self.dimension(key).read()).join_onto(
                batch_facts, [natural_key], "left"
            )
            batch_facts = batch_facts.withColumn(
                key, nvl2(natural_key, key, lit(NULL_KEY))
            ).drop(natural_key)
        batch_facts = materialize(batch_facts)
        self.validate(batch_facts)
        is_late = fact_table.on_stored_days(batch_facts)
        late_facts = batch_facts.filter(is_late)
        updated_facts = _merge_fact_totals(
            fact_table.read_for(late_facts, _GRAIN), late_facts
        )
        fact_table.upsert(
            batch_facts.filter(~is_late).unionByName(updated_facts), batch
        )

    def validate(self, facts: DataFrame | None = None) -> None:
        """Raise unless each key in `facts` (default: the fact table) matches one dimension row."""
        facts = self.facts().read() if facts is None else facts
        keys = facts.unpivot([], list(DIMENSIONS), "dimension", "key").withColumn(
            "rows", lit(0)
        )
        for key in DIMENSIONS:
            keys = keys.union(self.dimension(key).read().select(lit(key), key, lit(1)))
        counts = keys.groupBy("dimension", "key").agg(F.sum("rows").alias("rows"))
        if violation := counts.filter(col("rows") != 1).first():
            raise ValueError(
                f"The {violation.dimension} {violation.key} has {violation.rows} dimension rows."
            )

    def sales(self) -> DataFrame:
        """Return all facts joined to their dimensions, with both surrogate and natural keys."""
        df = self.facts().read()
        for key in DIMENSIONS:
            df = Lookup.of(self.dimension(key).read()).join_onto(df, [key])
        dimension_columns = (name for pair in DIMENSIONS.items() for name in pair)
        return df.select("sale_date", *dimension_columns, *_MEASURES)

    def _add_new_values(self, key: str, totals: DataFrame, batch: str) -> None:
        table = self.dimension(key)
        natural_key = col(DIMENSIONS[key])
        new_values = materialize(
            totals.select(natural_key)
            .distinct()
            .subtract(table.read().select(natural_key))
        )
        max_key = table.read().agg(F.max(key)).first()[0] or NULL_KEY
        numbered = with_global_row_number(
            new_values.filter(natural_key.isNotNull()), [natural_key], key
        )
        null_row = new_values.filter(natural_key.isNull()).withColumn(
            key, lit(NULL_KEY)
        )
        table.append(
            numbered.withColumn(key, col(key) + max_key).union(null_row), batch
        )


def _merge_fact_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` facts with the measures of matching `existing` facts added."""

    def merge_measure(measure: str) -> Column:
        old = col(f"stored.{measure}")
        new = col(f"added.{measure}")
        return coalesce(old + new, old, new).alias(measure)

    join_conditions = [
        col(f"added.{name}").eqNullSafe(col(f"stored.{name}")) for name in _GRAIN
    ]
    joined = incoming.alias("added").join(
        existing.alias("stored"), join_conditions, "left"
    )
    return joined.select(
        *(f"added.{name}" for name in _GRAIN), *map(merge_measure, _MEASURES)
    )
