"""Incremental updates to the daily fact, with change data capture for downstream consumers."""

from contextlib import ExitStack
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.feeds import FEEDS, ZONE_DAY, Readings
from wattmark.functions.numbers import exact_difference
from wattmark.operators.joins import union_all
from wattmark.operators.versions import upsert
from wattmark.plans.gold import DAILY_MEASURES, FACT_DAILY, daily_fact, gold_table
from wattmark.plans.silver import SilverTable
from wattmark.scratch import staged
from wattmark.session import run_concurrently
from wattmark.sources.tables import Table
from wattmark.sources.warehouse import AUDIT, Warehouse

TOLERANCE = 0.000001


def changed_rows(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return new or changed fact rows, with `change_kind` set to `inserted` or `updated`."""

    def has_changed(measure: str) -> Column:
        old, new = F.col("old")[measure], F.col(measure)
        return F.coalesce(
            F.abs(exact_difference(new, old)) > TOLERANCE, ~new.eqNullSafe(old)
        )

    change_kind = F.when(F.col("old").isNull(), "inserted").when(
        reduce(or_, map(has_changed, DAILY_MEASURES)), "updated"
    )
    previous_df = stored_df.select(*ZONE_DAY, F.struct(*DAILY_MEASURES).alias("old"))
    return (
        recomputed_df.join(previous_df, ZONE_DAY, "left")
        .select(*recomputed_df.columns, change_kind.alias("change_kind"))
        .dropna(subset=["change_kind"])
    )


def update_daily_fact(warehouse: Warehouse, documents_df: DataFrame) -> DataFrame:
    """Load new documents into silver and the stored daily fact, and return the changed fact rows.

    Only the affected zone-days are recomputed, and no zone is withheld from the update. Changes are
    appended to the `fact_changes` audit table first, then the fact is written, and silver's
    watermarks advance last. Logging is therefore at-least-once: a retry after a failure may log a
    change twice, but never loses one.
    """
    spark = warehouse.spark
    fact_table = gold_table(warehouse, FACT_DAILY)
    silver_tables = [SilverTable(warehouse, feed) for feed in FEEDS]
    with ExitStack() as stack:
        decode_steps = [
            partial(stack.enter_context, silver.pending(documents_df))
            for silver in silver_tables
        ]
        batches = run_concurrently(spark, decode_steps)
        affected_days_df = staged(
            union_all(batch_df.select(*ZONE_DAY) for batch_df in batches).distinct()
        )

        def read_affected_days(table: Table) -> DataFrame:
            table.recover()
            return table.read_near(affected_days_df).join(
                affected_days_df, ZONE_DAY, "left_semi"
            )

        def preview_upsert(silver: SilverTable, batch_df: DataFrame) -> DataFrame:
            return upsert(read_affected_days(silver.table), batch_df, silver.feed.keys)

        recomputed_df = daily_fact(
            Readings(*map(preview_upsert, silver_tables, batches))
        )
        changes_df = staged(changed_rows(read_affected_days(fact_table), recomputed_df))
        audit_df = changes_df.withColumn("changed_at", F.current_timestamp())
        warehouse.table(AUDIT, "fact_changes").append(audit_df)
        fact_table.upsert(changes_df.drop("change_kind"), ZONE_DAY)
        run_concurrently(
            spark,
            [
                partial(silver.commit, batch_df)
                for silver, batch_df in zip(silver_tables, batches)
            ],
        )
    return changes_df
