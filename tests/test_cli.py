import json

from tallystar.cli import main
from tallystar.plans.corrections import CurrentTxns


def test_corrections_are_merged(spark, odd_dir, folder):
    main(["correct", odd_dir, folder.path])
    current_df = CurrentTxns(folder).read()
    assert current_df.count() == current_df.select("txn_id").distinct().count() > 0
