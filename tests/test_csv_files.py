"""Staff and dropped-transaction CSV files given as line records (all lines made up)."""

import datetime as dt
from decimal import Decimal

from riskloom.operators import master_sync as ms
from riskloom.sources import drop_csv, staff_csv
from riskloom.sources.schemas import FILE_LINES, STAFF_MASTER

HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave"
T = dt.datetime(2026, 1, 4)


def lines(spark, files):
    rows = []
    for i, (name, body) in enumerate(files):
        for n, line in enumerate(body, start=1):
            rows.append((name, n, line, T + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, FILE_LINES)


def test_staff_typed_load_quoting(spark):
    good = [HEADER, '1,"BRIN, BRIN",Mark,mark,', '2,"UMBRA ""UMBRA""",-,N.A,4', "3,O'NEIL  CO,,\"\",0",
            '4,X,Y,Z,5', '4,X,Y,Z,5']
    bad = [HEADER, "abc,A,B,C,1", "5,A,B,C,1"]
    short = [HEADER, "6,A,B,1"]
    rows, rejected = staff_csv.typed_load(lines(spark, [("a.csv", good), ("b.csv", bad), ("c.csv", short)]))
    got = {r["line_no"]: tuple(r)[2:] for r in rows.collect()}
    assert got[2] == (Decimal(1), "BRIN, BRIN", "Mark", "mark", None)
    assert got[3] == (Decimal(2), 'UMBRA "UMBRA"', "-", "N.A", 4)
    assert got[4] == (Decimal(3), "O'NEIL  CO", None, "", 0)
    assert len(got) == 5
    rej = {r["file_name"]: (r["reason"], r["bad_line"]) for r in rejected.collect()}
    assert rej == {"b.csv": ("serial_number", 2), "c.csv": ("field_count", 2)}


def test_master_sync_keeps_company_and_later_files_win(spark):
    master = spark.createDataFrame([(Decimal(1), "STORED", "m", "d", 1), (Decimal(9), "UNTOUCHED", "m", "d", 1)],
                                   STAFF_MASTER)
    files = [("f1.csv", [HEADER, "1,NEWCO,a,b,2", "2,FIRST,a,b,3"]),
             ("f2.csv", [HEADER, "1,LATER,c,,", "2,SECOND,c,d,4"]),
             ("f3.csv", [HEADER, "1,X,x,x,1", "1,X,y,x,1"])]  # conflicting rows: rejected
    rows, rejected = ms.accepted_rows(lines(spark, files))
    out = {r["serial_number"]: tuple(r)[1:] for r in ms.apply_files(master, rows).collect()}
    assert out == {Decimal(1): ("STORED", "c", None, None), Decimal(2): ("FIRST", "c", "d", 4),
                   Decimal(9): ("UNTOUCHED", "m", "d", 1)}
    assert [r["reason"] for r in rejected.collect()] == ["serial_conflict"]
    again = ms.apply_files(ms.apply_files(master, rows), rows)
    assert sorted(again.collect()) == sorted(ms.apply_files(master, rows).collect())


def test_drop_files_by_header_name(spark):
    files = [("a.csv", ["transaction_id,amount,merchant,timestamp", "T1, 5000 ,Shell,2026-01-01 00:00:00",
                        "T2,5000.01,Shell,x"]),
             ("b.csv", ["amount,transaction_id,merchant,timestamp", "12.50,T3,\"Big, Shop\",t"]),
             ("c.csv", ["transaction_id,merchant,timestamp", "T4,M,t"]),
             ("d.csv", ["transaction_id,amount,merchant,timestamp", "T5,n/a,M,t", "T6,1,M,t"]),
             ("e.csv", ["transaction_id,amount,merchant,timestamp"]),
             ("f.csv", ["transaction_id,amount,merchant,timestamp", "T7,,M,t"])]
    ln = lines(spark, files)
    rows, failed = drop_csv.typed_rows(ln)
    got = {r["transaction_id"]: (r["amount"], r["merchant"]) for r in rows.collect()}
    assert got == {"T1": (5000.0, "Shell"), "T2": (5000.01, "Shell"), "T3": (12.5, "Big, Shop"), "T4": (0.0, "M")}
    status = {r["file_name"]: (r["status"], r["total"], r["high_risk"])
              for r in drop_csv.file_status(ln, drop_csv.parse_drop_lines(ln)).collect()}
    assert status == {"a.csv": ("ok", 2, 1), "b.csv": ("ok", 1, 0), "c.csv": ("ok", 1, 0),
                      "d.csv": ("failed", None, None), "e.csv": ("ok", 0, 0), "f.csv": ("failed", None, None)}
    assert sorted(r["file_name"] for r in failed.collect()) == ["d.csv", "f.csv"]
