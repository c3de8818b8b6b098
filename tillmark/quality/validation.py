"""Validate source tables and quarantine rows that the reports would drop or duplicate."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillmark.functions.clock import has_plausible_time
from tillmark.functions.ids import is_true, member_number
from tillmark.functions.payload import has_readable_payload
from tillmark.operators.joins import lookup_join
from tillmark.plans.people import members_with_number
from tillmark.scratch import materialize, scratch_scope
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources
from tillmark.vocabulary import MEMBER_LINK, VENUES

# A DataFrame with any helper columns its rules need, and a mapping of rule name to failure condition.
_RuleSet = tuple[DataFrame, dict[str, Column]]


def quarantine_sources(sources: Sources, quarantine_dir: str) -> DataFrame:
    """Copy invalid rows to ``<quarantine_dir>/<table>``, once per failed ``rule``, and count them.

    Returns one row per table and rule, including rules with no failures. Sources are not modified.
    """
    sources.check(*_RULES_BY_TABLE)
    summaries = []
    for table_name, build_rules in _RULES_BY_TABLE.items():
        source = sources.table(table_name)
        quarantine_table = PublishedTable(
            sources.spark, f"{quarantine_dir}/{table_name}"
        )
        with scratch_scope():
            df, rules = build_rules(source, sources)
            failed_rules = array_compact(
                array(*(when(condition, rule) for rule, condition in rules.items()))
            )
            quarantine_table.replace_rows(
                df.select(*source.columns, explode(failed_rules).alias("rule"))
            )
        summaries.append(
            _summarize_failures(
                table_name, list(rules), source, quarantine_table.read()
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_failures(
    table_name: str, rule_names: list[str], source: DataFrame, failures: DataFrame
) -> DataFrame:
    rule = col("rule")
    combined = source.select(lit(None).cast("string").alias("rule")).unionByName(
        failures.select(rule)
    )
    rule_stats = [
        struct(
            lit(table_name).alias("source_table"),
            lit(rule_name).alias("rule"),
            count_if(rule.isNull()).alias("total_rows"),
            count_if(rule == rule_name).alias("failed_rows"),
        )
        for rule_name in rule_names
    ]
    return combined.agg(array(*rule_stats).alias("figures")).select(inline("figures"))


def _calendar_rules(calendar: DataFrame, _: Sources) -> _RuleSet:
    return calendar, {
        "bad_window": ~is_true(col("event_start_dt") <= col("event_end_dt")),
        "bad_venue": ~is_true(col("event_store_type").isin(*VENUES)),
    }


def _traffic_rules(store_daily: DataFrame, _: Sources) -> _RuleSet:
    return store_daily, {"no_date_or_store": _is_missing_date_or_store()}


def _order_line_rules(order_lines: DataFrame, sources: Sources) -> _RuleSet:
    lines = order_lines.withColumn("member_number", member_number("crm_member_id"))
    buyers = lines.select("member_number").dropna().distinct()
    known_members = (
        members_with_number(sources.members).select("member_number").distinct()
    )
    flagged = _flag_matching_rows(
        lines, buyers.join(known_members, "member_number", "left_anti"), "is_unknown"
    )
    flagged = _flag_matching_rows(
        flagged,
        _find_duplicate_keys(lines, "original_order_id", "line_no"),
        "is_repeated",
        skew_probe=lines,
    )
    return flagged, {
        "no_date_or_store": _is_missing_date_or_store(),
        "bad_member_id": _is_invalid_member_id("crm_member_id"),
        "unknown_member": col("is_unknown"),
        "repeated_key": col("is_repeated"),
    }


def _member_rules(members: DataFrame, _: Sources) -> _RuleSet:
    parsed_members = members.withColumn(
        "member_number", member_number("member_detail_id")
    )
    flagged = _flag_matching_rows(
        parsed_members,
        _find_duplicate_keys(parsed_members, "member_number"),
        "is_repeated",
    )
    return flagged, {
        "bad_member_id": _is_invalid_member_id("member_detail_id"),
        "repeated_key": col("is_repeated"),
    }


def _event_rules(event_log: DataFrame, _: Sources) -> _RuleSet:
    return event_log, {
        "bad_payload": ~has_readable_payload(),
        "bad_time": ~has_plausible_time(),
    }


def _identity_rules(identities: DataFrame, _: Sources) -> _RuleSet:
    return identities, {
        "bad_member_id": (col("prop_key") == MEMBER_LINK)
        & _is_invalid_member_id("prop_value")
    }


def _tag_rules(contact_tags: DataFrame, _: Sources) -> _RuleSet:
    flagged = _flag_matching_rows(
        contact_tags, _find_duplicate_keys(contact_tags, "union_id"), "is_repeated"
    )
    return flagged, {"repeated_key": col("is_repeated")}


_RULES_BY_TABLE: dict[str, Callable[[DataFrame, Sources], _RuleSet]] = {
    "campaign_calendar": _calendar_rules,
    "legacy_calendar": _calendar_rules,
    "store_daily": _traffic_rules,
    "order_lines": _order_line_rules,
    "members": _member_rules,
    "event_log": _event_rules,
    "identities": _identity_rules,
    "contact_tags": _tag_rules,
}


def _is_missing_date_or_store() -> Column:
    return isnull("date_id") | isnull("brand_store_code")


def _is_invalid_member_id(id_col: str) -> Column:
    return isnotnull(id_col) & member_number(id_col).isNull()


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(*key_cols)
    )


def _flag_matching_rows(
    df: DataFrame, keys: DataFrame, flag_col: str, skew_probe: DataFrame | None = None
) -> DataFrame:
    """Flag rows that match ``keys``. The key set is usually small; materializing it exposes its size for join planning."""
    flagged_keys = materialize(keys, flag_col).withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, keys.columns, "left", skew_probe=skew_probe)
