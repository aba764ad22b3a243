"""CSV files of three kinds that land in a folder, before and after a restart. All files are made up."""

import os

from riskloom.streaming import landing_folder

STAFF = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
PARTNER = "report_id,batch_id,transactions,high_risk,received_at\n"


def land(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}.tmp", "w", encoding="utf-8") as file:
            file.write(text)
        os.rename(f"{folder}/{name}.tmp", f"{folder}/{name}")


def test_each_file_is_loaded_once_or_fails_whole(spark, out_dir):
    landing, out = f"{out_dir}/in", f"{out_dir}/out"

    def load():
        landing_folder.load_landed_files(spark, landing, out, f"{out_dir}/checkpoint")
        return {tuple(r) for r in landing_folder.registered_files(spark, out).select("file", "kind", "status", "row_count").collect()}

    land(landing, {
        "transactions/b/one.csv": "merchant,transaction_id,amount\nQuay,A,10\nQuay,A,10\n,B, 2.5\n",
        "transactions/bad.csv": "transaction_id,amount\nC,1\nD,12 50\n",
        "staff/good.csv": STAFF + '1,"Mill, Inc",x,,\n1,"Mill, Inc",x,,\n', "partner/head.csv": PARTNER, "other/no.csv": "a\n1\n"})
    first = {("transactions/b/one.csv", "transactions", "loaded", 3), ("transactions/bad.csv", "transactions", "failed", None),
             ("staff/good.csv", "staff", "loaded", 2), ("partner/head.csv", "partner", "loaded", 0)}
    assert load() == first
    land(landing, {"partner/1.csv": PARTNER + "P1,7,,3,2026-03-01 10:00:00\nP2,8,5,0,\n", "partner/2.csv": PARTNER + "P3,9,1,1,\nP4,,1,1,\n",
                   "staff/clash.csv": STAFF + "1,a,b,c,1\n1,a,b,c,2\n"})
    both = first | {("partner/1.csv", "partner", "loaded", 2), ("partner/2.csv", "partner", "failed", None), ("staff/clash.csv", "staff", "failed", None)}
    assert load() == both and load() == both
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("file_name", "reason", "bad_line").collect()) == [
        ("partner/2.csv", "batch_id", 3), ("staff/clash.csv", "serial_conflict", 3), ("transactions/bad.csv", "amount", 3)]
    assert sorted((r["transaction_id"], r["amount"]) for r in spark.read.parquet(f"{out}/transactions").collect()) == [("A", 10.0), ("A", 10.0), ("B", 2.5)]
    assert spark.read.parquet(f"{out}/staff").count() == 2 and spark.read.parquet(f"{out}/partner").count() == 2
