"""Resolve borrower name variants into one master record per institution.

Spellings with the same ``name_key`` in a country are treated as one name. Names are then linked by three matching
rules: typos, acronyms and renames. A loan transfer to another borrower, as when a treasury takes over a utility's
debt, does not create a link. Each connected component of names is one institution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from lendmart.functions.keys import borrower_id, surrogate_key
from lendmart.functions.money import total
from lendmart.functions.text import normalize_name, clean_code, name_key
from lendmart.models.balances import next_value, full_timeline_window
from lendmart.models.history import loan_timeline_window
from lendmart.operators.graph import with_component
from lendmart.operators.joins import union_all
from lendmart.operators.salting import with_group_totals
from lendmart.operators.similarity import one_edit_pairs
from lendmart.storage.scratch import materialize

# Below this length, a single edit indicates a different word rather than a typo.
_MIN_TYPO_NAME_LENGTH = 8
# A name with at least this many loans is only treated as a typo if its match has at least this many times as many.
_MIN_ESTABLISHED_LOANS = 4
_MIN_ACRONYM_LENGTH = 3


def resolve_borrowers(loans_df: DataFrame) -> DataFrame:
    """Return usage statistics for each spelling, with its institution's ``master_id`` and ``preferred_name``."""
    spellings_df = materialize(_aggregate_spelling_usage(loans_df), "spellings")
    names_df = materialize(_aggregate_name_usage(spellings_df), "names")
    links_df = union_all(
        [
            _find_typo_links(spellings_df, names_df),
            _find_acronym_links(names_df),
            _find_rename_links(names_df),
        ]
    )
    trimmed = regexp_replace(trim("borrower"), r"\s+", " ")
    is_mixed_case = (trimmed != upper(trimmed)) & (trimmed != lower(trimmed))
    name_rank = struct(
        col("held_loans") > 0,
        is_mixed_case,
        "held_loans",
        "row_count",
        trimmed.alias("name"),
    )
    resolved_df = with_group_totals(
        with_component(spellings_df, "name_id", links_df),
        "component",
        "borrower",
        # Use the earliest name's ID so that the key stays stable when new spellings appear.
        F.min(struct("first_seen", "name_id"))["name_id"].alias("master_id"),
        F.max(name_rank)["name"].alias("preferred_name"),
    )
    return resolved_df.drop("component")


def build_master_records(resolved_df: DataFrame) -> DataFrame:
    """Return one row per institution, with its loan count and debt as of each loan's latest snapshot."""
    return resolved_df.groupBy(
        "master_id", "preferred_name", nullif("home", lit("")).alias("country_code")
    ).agg(
        count_distinct("borrower").alias("spelling_count"),
        F.sum("held_loans").alias("loan_count"),
        total("held_debt").alias("obligation_usd"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def build_master_keys(resolved_df: DataFrame) -> DataFrame:
    """Map each named borrower in the borrower dimension to its institution.

    A name without a country code can match institutions in several countries; the most likely one is chosen.
    """
    best_match = F.max(struct("row_count", "master_id", "preferred_name")).alias(
        "likeliest"
    )
    return (
        resolved_df.groupBy("borrower", "country_code")
        .agg(best_match)
        .select(
            borrower_id(),
            "borrower",
            "country_code",
            "likeliest.master_id",
            "likeliest.preferred_name",
        )
    )


def _aggregate_spelling_usage(loans_df: DataFrame) -> DataFrame:
    """Aggregate usage of each raw name and country code: resolved country, date range and its loans' next borrower."""
    code = nullif(clean_code("country_code"), lit(""))
    has_loan_number = isnotnull("loan_number")
    is_latest = isnotnull("end_of_period") & next_value("end_of_period").isNull()
    enriched_df = loans_df.filter("borrower IS NOT NULL").withColumns(
        {
            "home": coalesce(
                code,
                when(has_loan_number, last(code, True).over(full_timeline_window())),
                lit(""),
            ),
            "is_held": has_loan_number & is_latest,
            "successor": when(
                has_loan_number & next_value("end_of_period").isNotNull(),
                next_value("borrower"),
            ),
            "is_new_loan": has_loan_number
            & ~lag("borrower").over(loan_timeline_window()).eqNullSafe(col("borrower")),
        }
    )
    return (
        enriched_df.groupBy(
            "borrower",
            "country_code",
            "home",
            nullif("successor", "borrower").alias("successor"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if("is_new_loan").alias("loans"),
            count_if("is_held").alias("held_loans"),
            total("borrowers_obligation_usd", col("is_held")).alias("held_debt"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumns(
            {
                "bare": normalize_name("borrower"),
                "successor": normalize_name("successor"),
            }
        )
        .withColumns({"name": name_key("bare"), "successor": name_key("successor")})
        .withColumn("name_id", surrogate_key("name", "home"))
    )


def _aggregate_name_usage(spellings_df: DataFrame) -> DataFrame:
    """Aggregate usage per name. ``heir`` is set if the name has no loans left and all moved to a single other name."""
    successor = nullif("successor", "name")
    sole_successor = when(
        (F.sum("held_loans") == 0) & (F.min(successor) == F.max(successor)),
        F.min(successor),
    )
    return spellings_df.groupBy("name_id", "home", "name").agg(
        F.sum("loans").alias("loans"),
        F.min("first_seen").alias("first_seen"),
        F.min(when(successor.isNotNull(), col("last_seen"))).alias("handed_over"),
        sole_successor.alias("heir"),
    )


def _find_typo_links(spellings_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Link each rare name to its most frequent match at edit distance 1. Names with different numbers never match.

    Normalized spellings are compared too, since a typo in a stop word changes the name key by more than one edit.
    """
    numbers = regexp_extract_all("form", lit(r"(\d+)")).alias("numbers")
    variants_df = (
        spellings_df.selectExpr("name_id", "explode(array(name, bare)) AS form")
        .filter(length("form") >= _MIN_TYPO_NAME_LENGTH)
        .distinct()
        .join(names_df, "name_id")
        .select(
            struct("home", numbers).alias("block"), "form", struct("loans", "name_id")
        )
    )
    pairs_df = one_edit_pairs(variants_df, "block", "form")
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            variants_df.toDF("block", f"text_{side}", side), ["block", f"text_{side}"]
        )
    return (
        pairs_df.filter("a != b")
        .select(least("a", "b").alias("rare"), greatest("a", "b").alias("usual"))
        .filter(
            f"rare.loans < {_MIN_ESTABLISHED_LOANS} OR rare.loans * {_MIN_ESTABLISHED_LOANS} <= usual.loans"
        )
        .groupBy(col("rare.name_id").alias("source"))
        .agg(F.max("usual")["name_id"].alias("target"))
    )


def _find_acronym_links(names_df: DataFrame) -> DataFrame:
    """Link an acronym to the full name, if any, that has a majority of the loans among names with those initials."""
    initials = regexp_replace("name", r"(\S)\S* ?", "$1")
    expansions_df = (
        names_df.filter(length(initials) >= _MIN_ACRONYM_LENGTH)
        .groupBy("home", initials.alias("name"))
        .agg(
            F.max(struct("loans", "name_id")).alias("usual"),
            F.sum("loans").alias("all_loans"),
        )
        .filter("usual.loans * 2 > all_loans")
    )
    return names_df.join(expansions_df, ["home", "name"]).selectExpr(
        "name_id AS source", "usual.name_id AS target"
    )


def _find_rename_links(names_df: DataFrame) -> DataFrame:
    """Link a name to its sole successor, unless the successor appeared in any country before the transfer."""
    first_seen_df = names_df.groupBy(col("name").alias("heir")).agg(
        F.min("first_seen").alias("debut")
    )
    return (
        names_df.join(first_seen_df, "heir")
        .filter("debut > handed_over")
        .select(
            col("name_id").alias("source"),
            surrogate_key("heir", "home").alias("target"),
        )
    )
