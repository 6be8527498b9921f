-- Each loan's terms in every snapshot.
SELECT * EXCLUDE (is_latest) FROM loan_versions
