"""The command line runs the ingest from landed CSV files and then the warehouse load."""

import os
import subprocess
import sys

from payflow.schemas import BUSINESS_COLUMNS

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_screen_then_load_from_the_command_line(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    # A made-up landed batch file.
    with open(os.path.join(landing, "transactions_20240101_100000.csv"), "w") as fh:
        fh.write(",".join(BUSINESS_COLUMNS) + "\n")
        for txid, user, amount in [("A", 1, "10.0"), ("B", 2, "5000.0"), ("C", 3, "12.5")]:
            fh.write(f"{txid},{user},7,{amount},MXN,approved,2024-01-01 09:59:00,"
                     "credit_card,Visa,MX,00,ok,3.0,0.3,9.7,mobile,10.0.0.1,Agent,1,200,True,1,"
                     "retail,False,2024-01-02\n")
    lake, wh = os.path.join(workdir, "lake"), os.path.join(workdir, "warehouse")
    env = dict(os.environ, PYTHONPATH=ROOT)
    for args in (["create", "--warehouse", wh],
                 ["screen", "--raw", landing, "--csv", "--lake", lake, "--amount-threshold", "12"],
                 ["load", "--lake", lake, "--warehouse", wh]):
        subprocess.run([sys.executable, "-m", "payflow", "--master", "local[2]", *args],
                       check=True, env=env, cwd=workdir, capture_output=True, timeout=600)
    facts = spark.read.parquet(os.path.join(wh, "fact_transactions")).collect()
    assert sorted(f.transaction_id for f in facts) == ["A"]
    suspicious = spark.read.parquet(os.path.join(lake, "suspicious")).collect()
    assert sorted(s.transaction_id for s in suspicious) == ["B", "C"]
