"""Imported check logs and the search index over log terms, by hand-written answers."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import pathlib
import tempfile

from ledgerwatch.operators import log_search_index as search
from ledgerwatch.sources import check_logs
from ledgerwatch.sources.schemas import SCHEMAS

AT = dt.datetime(2026, 9, 1, 6)
# Log lines made up for the test, with what each should give; None means quarantined.
LINES = {
    "2026-09-01T06:00:00Z - ion-mainnet - ERROR: there is a gap at block: 7 and blockchain local tip is at 9!": (AT, "gaps", "ion-mainnet", "ERROR", 7, 9, None, None, None),
    "2026-09-01T06:00:00Z - ion - INFO: there is no gap until now and blockchain local tip is at .": (AT, "gaps", "ion", "INFO", None, None, None, None, None),
    "2026-09-01T06:00:00Z -  007  - ERROR: block  is duplicated!": (AT, "duplicates", " 007 ", "ERROR", None, None, None, None, None),
    "2026-09-01T06:00:00Z - a - b - ERROR: block 5000000000 has fail record type 25!": (AT, "failures", "a - b", "ERROR", 5000000000, None, 25, None, None),
    "2026-09-01T06:00:00Z - ion - processed: 3 remaining: ": (AT, "progress", "ion", "INFO", None, None, None, 3, None),
    "2026-09-01T06:00:00Z - ion - ERROR: block 5 has fail record type 5000000000!": None,
    "2026-13-01T06:00:00Z - ion - ERROR: block 5 is duplicated!": None,
    "2026-09-01T06:00:00Z - ion - ERROR: block 5 is duplicated! (again)": None,
    "psql: connection refused": None,
    "": None,
}


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_lines_of_known_forms_become_findings(spark):
    base = pathlib.Path(tempfile.mkdtemp(prefix="run-"))
    log, table = base / "continuous.log", str(base / "imported")
    log.write_text("\n".join(LINES) + "\n")
    (base / "other.log").write_text(next(iter(LINES)) + "\n")
    first = next(iter(LINES.values()))
    want = sorted([*filter(None, LINES.values()), first], key=str)
    for _ in range(2):  # importing the same files again adds nothing
        check_logs.import_check_logs(spark, str(base / "*.log"), table)
        assert _rows(check_logs.read_imported_findings(spark, table)) == want
        quarantined = [row.line for row in check_logs.read_quarantined_lines(spark, table).collect()]
        assert sorted(quarantined) == sorted(line for line, found in LINES.items() if found is None)
    with log.open("a") as grown:
        grown.write(next(iter(LINES)) + "\n")
    check_logs.import_check_logs(spark, str(log), table)
    assert _rows(check_logs.read_imported_findings(spark, table)) == sorted([*want, first], key=str)


def _record(index_name, snapshot, doc_id, message):
    return (index_name, snapshot, doc_id, 0, "INFO", "api", message)


def test_search_index_grows_by_day(spark):
    # Log records made up for the test.
    first_day = [
        _record("api-1", None, "a", "Timeout: \x1b[31mtimeout\x1b[0m after 30s, cafÉ"),
        _record("api-1", "s1", "a", "replaced copy"),
        _record("api-1", "s1", "b", "TIMEOUT"),
        _record("api-2", None, "a", "-- !"),
        _record("api-2", None, "b", None),
    ]
    path = tempfile.mkdtemp(prefix="run-") + "/terms"
    search.update_term_index(spark.createDataFrame(first_day, SCHEMAS["log_records"]), path)
    want = [("30s", "api-1", 1), ("after", "api-1", 1), ("cafÉ", "api-1", 1), ("timeout", "api-1", 2)]
    assert _rows(search.read_term_index(spark, path)) == want

    # Changed records of a log index that is done already are read only when it is named.
    later = [_record("api-1", None, "a", "fixed"), _record("api-2", None, "a", "late"), _record("api-3", None, "a", "timeout")]
    records = spark.createDataFrame(later, SCHEMAS["log_records"])
    search.update_term_index(records, path)
    assert _rows(search.read_term_index(spark, path)) == sorted([*want, ("timeout", "api-3", 1)], key=str)
    assert _rows(search.find_term(spark, path, "TimeOut")) == [("api-1", 2), ("api-3", 1)]
    search.update_term_index(records, path, "api-1")
    assert _rows(search.read_term_index(spark, path)) == [("fixed", "api-1", 1), ("timeout", "api-3", 1)]


def test_lookup_reaches_the_scan(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/terms"
    search.update_term_index(spark.createDataFrame([_record("api-1", None, "a", "one two")], SCHEMAS["log_records"]), path)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        search.find_term(spark, path, "Two").explain()
    assert "EqualTo(term,two)" in plan.getvalue()
