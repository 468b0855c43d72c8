"""Export scanning and file-level ingestion decisions (bodies made up for the tests)."""

import json

import pytest

from triagewatch.operators import ingestion as IG
from triagewatch.schema import EXPORT_FILES_SCHEMA
from triagewatch.sources import exports as EX

HEADER = ("alert_id,analyst_id,triage_timestamp,closure_timestamp,closure_type,severity_assigned,"
          "severity_verified,enrichment_actions,escalation_flag,notes,mitre_tactic")


def rec(i, **kw):
    base = {"alert_id": f"ALERT_{i}", "analyst_id": "ANALYST_1", "triage_timestamp": "2026-06-20T10:00:00Z",
            "closure_timestamp": "2026-06-20T10:03:00Z", "closure_type": "dismissed", "severity_assigned": "low",
            "severity_verified": "low", "enrichment_actions": 3, "escalation_flag": False, "notes": "ok"}
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def files(spark):
    csv_body = "\r\n".join([
        HEADER,
        'ALERT_1,ANALYST_1,2026-06-20T10:00:00Z,2026-06-20T10:03:00Z,dismissed,low,low,2.7,True,"a, ""quoted""\nline",Impact',
        "ALERT_2,ANALYST_1,2026-06-20T10:01:00Z,2026-06-20T10:04:00Z,escalated,high,high,4,false,,",
    ]) + "\r\n"
    bad_csv = "\n".join([HEADER, "ALERT_3,ANALYST_1,nope,2026-06-20T10:04:00Z,dismissed,low,low,1,True,x,Impact"])
    no_flag_header = "alert_id,analyst_id\nALERT_9,ANALYST_1\n"
    js = json.dumps([rec(5, enrichment_actions=2.7, notes="日本 ✓"), rec(6, escalation_flag="yes", siem_provider="S")],
                    ensure_ascii=False)
    rows = [
        ("landing/site_001/analyst_logs_202606201000.csv", "csv", None, csv_body),
        ("landing/site_001/analyst_logs_202606201100.CSV", "CSV", None, bad_csv),
        ("landing/site_002/analyst_logs_202606201200.json", "json", None, js),
        ("landing/site_002/analyst_logs_202606201300.csv", "csv", None, no_flag_header),
        ("landing/site_003/analyst_logs_202606201400.xlsx", "xlsx", None, csv_body),
    ]
    return spark.createDataFrame(rows, EXPORT_FILES_SCHEMA)


def test_csv_records_follow_rfc4180(files):
    got = {r.alert_id: r for r in EX.scan_csv_exports(files).collect()}
    assert got["ALERT_1"].notes == 'a, "quoted"\nline'
    assert got["ALERT_1"].enrichment_actions == 2 and got["ALERT_1"].escalation_flag is True
    assert got["ALERT_2"].notes is None and got["ALERT_2"].mitre_tactic is None
    assert got["ALERT_2"].escalation_flag is False and got["ALERT_2"].siem_provider is None
    assert got["ALERT_1"].record_no == 1 and got["ALERT_2"].record_no == 2


def test_json_records_keep_types_and_text(files):
    got = {r.alert_id: r for r in EX.scan_json_exports(files).collect()}
    assert got["ALERT_5"].enrichment_actions == 2 and got["ALERT_5"].notes == "日本 ✓"
    assert got["ALERT_6"].escalation_flag is None and got["ALERT_6"].siem_provider == "S"


def test_optional_defaults_apply_only_to_absent_columns(files):
    got = {(r.file_path.rsplit("/", 1)[1], r.record_no): r for r in EX.optional_defaults(files).collect()}
    r = got[("analyst_logs_202606201000.csv", 2)]
    assert r.siem_provider == "All Log Sources (OCSF Stream)" and r.context_switch_count == 2
    assert r.mitre_tactic is None  # present in the header, empty field stays null
    j = got[("analyst_logs_202606201200.json", 1)]
    assert j.siem_provider is None  # named by another record of the same file


def test_file_status_and_latest_export(files):
    recs = EX.scan_files(files)
    st = {r.file_path.rsplit("/", 1)[1]: r for r in IG.file_status(files, recs).collect()}
    assert st["analyst_logs_202606201000.csv"].status == "accepted"
    assert st["analyst_logs_202606201100.CSV"].status == "rejected"
    assert st["analyst_logs_202606201100.CSV"].first_rule == "bad_timestamp"
    assert st["analyst_logs_202606201200.json"].first_rule == "flag_not_boolean"
    assert st["analyst_logs_202606201300.csv"].first_rule == "missing_column"
    assert st["analyst_logs_202606201400.xlsx"].status == "unsupported"
    assert st["analyst_logs_202606201400.xlsx"].records == 0
    latest = EX.latest_export(files).collect()
    assert {r.file_path for r in latest} == {"landing/site_002/analyst_logs_202606201300.csv"}


def test_long_notes_are_read_whole(spark):
    body = f"{HEADER}\nALERT_1,ANALYST_1,,,dismissed,low,low,1,True,{'x' * 200_000},Impact\n"
    files = spark.createDataFrame([("long.csv", "csv", None, body)], EXPORT_FILES_SCHEMA)
    assert len(EX.scan_csv_exports(files).first().notes) == 200_000


def test_parse_failures(spark):
    readable = {"a.csv": "x,y\n1\n1,2\n", "b.csv": "x,y", "c.csv": 'x,y\n1,a"b\n2,"c"d\n', "d.json": " [] ", "e.JSON": '[{"a": 1e999}]',
                "f.csv": f'x\n"{"n" * 200_000}"\n', "g.csv": 'x\n"a\n\n""b"""\n', "h.json": '[{"a": ' + "9" * 5000 + "}]"}
    broken = {  # made up for the test: cut off, of the wrong shape or with stray fields
        "k.csv": "", "l.csv": " \n\t", "m.csv": 'x,y\n1,"a\n', "n.csv": "x,y\n1,2,3\n", "o.csv": '"x', "p.json": '{"a": 1}', "q.json": "[1]",
        "r.json": '[{"a": NaN}]', "s.json": "", "t.json": '[{"a": 1}', "u.csv": 'x\n"a""\n'}
    files = spark.createDataFrame(
        [(name, name.rsplit(".")[1], None, body) for name, body in {**readable, **broken, "z.xlsx": "x,y\n1,2\n"}.items()], EXPORT_FILES_SCHEMA)
    got = {r.file_path: r.reason for r in EX.parse_failures(files).collect()}
    assert got == {**dict.fromkeys(broken, "unparseable"), "z.xlsx": "unsupported"}


def test_files_without_readable_records_are_rejected(spark):
    required = HEADER.removesuffix(",mitre_tactic")
    row = "ALERT_1,ANALYST_1,2026-06-20T10:00:00Z,2026-06-20T10:03:00Z,dismissed,low,low,2,True"
    bodies = {  # made up for the test, one of them cut off
        "cut.json": '[{"alert_id": "A', "empty.csv": required + "\n", "short.csv": "alert_id,analyst_id\n",
        "no_notes.csv": required.removesuffix(",notes") + "\n" + row + "\n", "good.csv": required + "\n" + row + ",ok\n"}
    files = spark.createDataFrame([(name, name.rsplit(".")[1], None, body) for name, body in bodies.items()], EXPORT_FILES_SCHEMA)
    got = {r.file_path: tuple(r)[1:] for r in IG.file_status(files, EX.scan_files(files)).collect()}
    assert got == {
        "cut.json": ("rejected", 0, 0, "missing_column"), "empty.csv": ("accepted", 0, 0, None),
        "short.csv": ("rejected", 0, 0, "missing_column"), "no_notes.csv": ("rejected", 1, 0, "missing_column"),
        "good.csv": ("accepted", 1, 0, None)}
    assert [r.file_path for r in EX.union_exports(files).orderBy("file_path").collect()] == ["good.csv", "no_notes.csv"]


def test_no_body_stops_the_others(spark):
    """Well-formed bodies with values that no column can hold, made up for the test, next to a good file."""
    def body(**values):
        return json.dumps([rec(1), rec(2, **values)])

    bodies = {
        "digits.json": body(enrichment_actions=0).replace('"enrichment_actions": 0', '"enrichment_actions": ' + "9" * 400),
        "more_digits.json": body(notes=0).replace('"notes": 0', '"notes": ' + "9" * 5000),
        "half_pair.json": body(notes="a\ud83d b \ud83e\udd89"), "half_key.json": '[{"\\ud83d": 1, "alert_id": "K"}]',
        "object.json": json.dumps(rec(3)), "exact.json": body(enrichment_actions=9007199254740993),
        "numbers.csv": "alert_id,enrichment_actions,ai_accepted\n" + "".join(
            f"{i},{x},{y}\n" for i, (x, y) in enumerate([("1_000", "1_0"), ("9007199254740993", "1"), ("-2.7", "2.0"), ("1e3", "99999999999"), ("1e999999999", "+1"),
                                                         ("nan", "x"), ("\u0661", "\u0661"), ("9223372036854775808", "0"), ("1e-999999999", "007")])),
        "good.csv": HEADER + "\nGOOD,ANALYST_1,,,dismissed,low,low,1,True,ok,Impact\n"}
    files = spark.createDataFrame([(name, name.rsplit(".")[1], None, text) for name, text in bodies.items()], EXPORT_FILES_SCHEMA)
    got = {(r.file_path, r.record_no): r for r in EX.union_exports(files).collect()}
    assert got["good.csv", 1].alert_id == "GOOD"
    assert got["digits.json", 1].enrichment_actions == 3 and got["digits.json", 2].enrichment_actions is None
    assert got["more_digits.json", 2].notes == "9" * 5000
    assert got["half_pair.json", 2].notes == "a\ufffd b \U0001f989"
    assert got["half_key.json", 1].alert_id == "K" and not any(path == "object.json" for path, _ in got)
    assert got["exact.json", 2].enrichment_actions == 9007199254740993
    assert [(got["numbers.csv", i].enrichment_actions, got["numbers.csv", i].ai_accepted) for i in range(1, 10)] == [
        (None, None), (9007199254740993, 1), (-2, None), (1000, None), (None, 1), (None, None), (None, None), (None, 0), (0, 7)]
    unreadable = {r.file_path for r in EX.parse_failures(files).collect()}
    assert unreadable == {"object.json"} == {r.file_path for r in EX.scan_files(files).where("record_no = 0 and file_columns is null").collect()}


def test_large_files_come_in_several_batches(spark):
    files = spark.createDataFrame([("big.csv", "csv", None, "alert_id\n" + "".join(f"{i}\n" for i in range(25_000)))], EXPORT_FILES_SCHEMA)
    rows = EX.scan_csv_exports(files).select("record_no", "alert_id").collect()
    assert sorted((r.record_no, int(r.alert_id) + 1) for r in rows) == [(i, i) for i in range(1, 25_001)]
