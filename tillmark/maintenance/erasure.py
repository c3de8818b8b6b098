"""Apply erasure requests by copying the sources without the requesters' personal data, preserving sales totals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillmark.functions.ids import member_number
from tillmark.functions.payload import payload_field
from tillmark.operators.joins import lookup_join
from tillmark.plans.people import identity_values, linked_member_numbers
from tillmark.plans.tags import latest_states, states_from_changes
from tillmark.scratch import materialize, scratch_scope
from tillmark.sources.tables import Sources
from tillmark.vocabulary import MEMBER_LINK, UNION_LINK

PERSONAL_TABLES = (
    "contact_tags",
    "tag_changes",
    "members",
    "campaign_invitations",
    "event_log",
    "identities",
    "order_lines",
)


def get_deleted_union_ids(tag_changes_df: DataFrame) -> DataFrame:
    """Return the union ids whose latest valid change is a delete."""
    latest_df = latest_states(states_from_changes(tag_changes_df))
    return latest_df.filter(col("deleted") & (col("union_id") != "")).select("union_id")


def erase_people(sources: Sources, requests_df: DataFrame, target: str) -> Sources:
    """Copy ``PERSONAL_TABLES`` to the new source directory ``target``, erasing each requested ``union_id``.

    Linked tracking ids and their member numbers are also erased. Links are not followed further, so erasure
    does not cascade through shared devices. All order lines are retained, with erased member ids set to null.
    The output is read back for verification, and the call fails if it still contains an id marked for erasure.
    """
    cleaned_sources = Sources(sources.spark, target)
    sources.check(*PERSONAL_TABLES)
    with scratch_scope():
        erasure_ids = _resolve_erasure_ids(sources.identities, requests_df)
        for table in PERSONAL_TABLES:
            flagged_df, is_retained = _flag_for_erasure(
                sources, table, erasure_ids
            ), ~col("is_due")
            if table == "order_lines":
                cleaned_df = flagged_df.withColumn(
                    "crm_member_id", when(is_retained, col("crm_member_id"))
                )
            else:
                cleaned_df = flagged_df.filter(is_retained)
            cleaned_df.drop("is_due").write.parquet(f"{target}/{table}.parquet")
        residual_dfs = (
            _flag_for_erasure(cleaned_sources, table, erasure_ids)
            .filter("is_due")
            .select(lit(table))
            for table in PERSONAL_TABLES
        )
        if failed_tables := [
            table
            for (table,) in reduce(DataFrame.union, residual_dfs).distinct().collect()
        ]:
            raise RuntimeError(
                f"Erased people remain in {', '.join(failed_tables)} at {target}."
            )
    return cleaned_sources


def erasure_summary(sources: Sources, cleaned_sources: Sources) -> DataFrame:
    """Return per-table counts of rows retained, rows removed and rows whose member id was set to null."""

    def count_rows(dataset: Sources, table: str, is_copy: bool) -> DataFrame:
        member_id_count = count("crm_member_id") if table == "order_lines" else lit(0)
        return dataset.table(table).agg(
            lit(table), lit(is_copy), count("*"), member_id_count
        )

    count_dfs = (
        count_rows(dataset, table, dataset is cleaned_sources)
        for table in PERSONAL_TABLES
        for dataset in (sources, cleaned_sources)
    )
    sign = when(col("is_copy"), -1).otherwise(1)
    return (
        reduce(DataFrame.union, count_dfs)
        .toDF("source_table", "is_copy", "rows", "named")
        .groupBy("source_table")
        .agg(
            F.sum(when(col("is_copy"), col("rows"))).alias("kept_rows"),
            F.sum(sign * col("rows")).alias("removed_rows"),
            F.sum(sign * col("named")).alias("blanked_rows"),
        )
    )


def _resolve_erasure_ids(
    identities_df: DataFrame, requests_df: DataFrame
) -> dict[str, DataFrame]:
    def get_linked_ids(links_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        matched_df = lookup_join(
            links_df.toDF("id", "linked"), ids_df, ["id"], "left_semi"
        )
        return materialize(
            matched_df.select(col("linked").alias("id")).dropna().distinct(), "erased"
        )

    union_ids_df = materialize(
        requests_df.select(col("union_id").alias("id")).dropna().distinct(), "erased"
    )
    visitor_ids_df = get_linked_ids(
        identity_values(identities_df, UNION_LINK, "union_id").select(
            "union_id", "gio_id"
        ),
        union_ids_df,
    )
    return {
        "union": union_ids_df,
        "visitor": visitor_ids_df,
        "member": get_linked_ids(linked_member_numbers(identities_df), visitor_ids_df),
    }


def _flag_for_erasure(
    sources: Sources, table: str, erasure_ids: dict[str, DataFrame]
) -> DataFrame:
    """Return the table with an ``is_due`` flag that is true if any id on the row is in ``erasure_ids``."""
    link_type = col("prop_key")
    id_columns = {
        "contact_tags": {"union": col("union_id")},
        "tag_changes": {"union": col("union_id")},
        "members": {"member": member_number("member_detail_id")},
        "campaign_invitations": {"member": member_number("crm_member_id")},
        "order_lines": {"member": member_number("crm_member_id")},
        "event_log": {"visitor": col("gio_id"), "union": payload_field("unionId")},
        "identities": {
            "visitor": col("gio_id"),
            "union": when(link_type == UNION_LINK, col("prop_value")),
            "member": when(link_type == MEMBER_LINK, member_number("prop_value")),
        },
    }
    source_df = sources.table(table)
    flagged_df = source_df.withColumn("is_due", lit(False))
    for id_type, id_col in id_columns[table].items():
        lookup_df = erasure_ids[id_type].withColumn("found", lit(True))
        probe_df = source_df.select(id_col.alias("id"))
        flagged_df = lookup_join(
            flagged_df.withColumn("id", id_col),
            lookup_df,
            ["id"],
            "left",
            skew_probe=probe_df,
        )
        flagged_df = flagged_df.withColumn(
            "is_due", col("is_due") | isnotnull("found")
        ).drop("id", "found")
    return flagged_df
