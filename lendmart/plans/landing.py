"""Ingest downloads into a warehouse's landing zone."""

from datetime import date

from pyspark.sql import DataFrame

from lendmart.models import landing
from lendmart.operators.joins import broadcast_if_small
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.warehouse import Warehouse


def land_statement_files(
    warehouse: Warehouse,
    loan_files: DataFrame,
    run_day: date,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Land valid files whose keys aren't already in the landing zone or ``archive``, and return each file's status."""
    zone = warehouse.landing_zone()
    parsed = landing.parse_loan_filenames(loan_files)
    # List only the files' destination folders, one per portfolio and snapshot.
    folders = [
        folder for (folder,) in parsed.select("folder").dropna().distinct().collect()
    ]
    stored_keys = zone.read(folders).select("object_key")
    if archive is not None:
        stored_keys = stored_keys.union(archive.select("object_key"))

    with (
        cached(landing.find_existing_keys(parsed, stored_keys)) as existing,
        warehouse.spooled(
            landing.classify_loan_files(
                parsed, broadcast_if_small(existing, existing.count())
            )
        ) as files,
    ):
        rejected = files.filter("status IN ('bad_name', 'bad_body')").withColumnRenamed(
            "status", "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: zone.put(landing.build_loan_documents(files, run_day)),
            lambda: warehouse.table("quarantine.loan_files").add_missing(rejected),
        )
        return warehouse.publish("audit.loan_file_landing", files)


def land_rate_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Land the latest valid response per second, and return each response's status."""
    zone = warehouse.landing_zone()
    with cached(landing.with_response_metadata(responses)) as enriched:
        classified = landing.classify_responses(enriched)
        failed = enriched.filter("failure IS NOT NULL").withColumnRenamed(
            "failure", "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: zone.put(
                landing.build_response_documents(classified), overwrite=True
            ),
            lambda: warehouse.table("quarantine.fx_responses").add_missing(failed),
        )
        return warehouse.publish("audit.fx_response_landing", classified)
