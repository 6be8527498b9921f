"""Derived attributes that statements don't provide, stored alongside the loan and borrower dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_intersect,
    bool_or,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    exists,
    get,
    last_day,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
    year,
)

from lendmart.functions.keys import loan_id
from lendmart.functions.text import normalize_name, name_key
from lendmart.models.balances import next_value
from lendmart.models.history import LOAN_ORDER
from lendmart.portfolios import IDA

# Maps IBRD instrument codes to product lines. All IDA loans are credits.
PRODUCT_LINES = {
    "NPL": "Non-Pool Loan",
    "CPL": "Currency Pool Loan",
    "SCPD": "Single Currency Pool Loan",
    "SCPM": "Single Currency Pool Loan",
    "SCPY": "Single Currency Pool Loan",
    "SCL": "Single Currency Loan",
    "FSL": "Fixed Spread Loan",
    "BLNR": "Regular B-Loan",
    "BLNC": "Contingency B Loan",
    "GUBF": "Guarantee Facility",
}

# English, French and Spanish keywords for each borrower type. The first matching type takes precedence, so a
# municipal bank is a financial institution and a ministry of railways is not a company.
TYPE_KEYWORDS = {
    "central_government": [
        "ministry",
        "ministere",
        "ministerio",
        "secretaria",
        "treasury",
        "tresor",
        "erario",
    ],
    "financial_institution": [
        "bank",
        "banque",
        "banco",
        "fund",
        "fonds",
        "fondo",
        "credit",
        "credito",
        "caisse",
    ],
    "company": [
        "company",
        "corporation",
        "holding",
        "ltd",
        "limited",
        "inc",
        "societe",
        "empresa",
        "operator",
    ],
    "public_agency": [
        "agency",
        "agence",
        "agencia",
        "authority",
        "board",
        "commission",
        "institute",
        "trust",
    ],
    "local_government": [
        "municipality",
        "municipalite",
        "municipio",
        "city",
        "ville",
        "province",
        "district",
    ],
}
# Weaker fallback keywords, used when none of the above match.
SECTOR_KEYWORDS = {
    "company": ["railways", "telecom", "power", "energie", "grid", "airlines"],
    "public_agency": ["irrigation", "drainage", "roads", "water", "port"],
    "central_government": [
        "republic",
        "republique",
        "republica",
        "kingdom",
        "government",
    ],
}

# Minimum keyword length for fuzzy matching, which accepts an edit distance of 1 or a substring match.
_MIN_DISTINCTIVE_LENGTH = 6


def derive_loan_attributes(loan_rows: DataFrame) -> DataFrame:
    """Derive the product line, approval fiscal year and interest rate type for each non-null loan number.

    Product line and fiscal year come from the loan's latest row. Fiscal years start in July of the previous year.
    The rate type is based on all monthly balances: ``multiple`` if any rate is 0, ``variable`` if the rates differ,
    otherwise ``fixed``, or null if there are no rates.
    """
    month = last_day("end_of_period")
    is_last_in_month = month.isNotNull() & ~month.eqNullSafe(
        last_day(next_value("end_of_period"))
    )
    loans = (
        loan_rows.filter("loan_number IS NOT NULL")
        .withColumn("rate", when(is_last_in_month, col("interest_rate")))
        .groupBy("loan_number")
        .agg(
            F.max(struct(*LOAN_ORDER, "loan_type", "board_approval_date")).alias(
                "latest"
            ),
            when(bool_or(col("rate") == 0), "multiple")
            .when(F.min("rate") < F.max("rate"), "variable")
            .when(count("rate") > 0, "fixed")
            .alias("interest_rate_type"),
        )
    )
    line_map = map_from_arrays(
        lit(list(PRODUCT_LINES)), lit(list(PRODUCT_LINES.values()))
    )
    line = when(col("latest.source_system") == IDA.name, "Credit").otherwise(
        line_map[col("latest.loan_type")]
    )
    fiscal_year = year(add_months("latest.board_approval_date", 6)).alias(
        "approval_fiscal_year"
    )
    return loans.select(
        loan_id(),
        "loan_number",
        "latest.loan_type",
        line.alias("product_line"),
        "interest_rate_type",
        fiscal_year,
    )


def classify_borrowers(borrowers: DataFrame) -> DataFrame:
    """Classify borrowers by name, adding ``borrower_type`` (default ``unknown``) and the matched ``type_word``.

    Matching ignores case, accents and punctuation, and handles common abbreviations. Exact matches take
    precedence over fuzzy matches.
    """
    pairs = [
        (word, label)
        for mapping in (TYPE_KEYWORDS, SECTOR_KEYWORDS)
        for label, words in mapping.items()
        for word in words
    ]
    keywords, labels = (lit(list(values)) for values in zip(*pairs))

    def is_fuzzy_match(keyword: Column) -> Column:
        has_similar_token = exists(
            "words", lambda token: levenshtein(token, keyword, 1) >= 0
        )
        return (length(keyword) >= _MIN_DISTINCTIVE_LENGTH) & (
            has_similar_token | contains("bare", keyword)
        )

    best_match = coalesce(
        get(array_intersect(keywords, "words"), 0),
        get(F.filter(keywords, is_fuzzy_match), 0),
    )
    return (
        borrowers.withColumn("bare", normalize_name("borrower"))
        .withColumn("words", split(concat_ws(" ", "bare", name_key("bare")), " "))
        .withColumn("type_word", best_match)
        .withColumn(
            "borrower_type",
            coalesce(
                map_from_arrays(keywords, labels)[col("type_word")], lit("unknown")
            ),
        )
    )
