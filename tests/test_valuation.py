"""P/E forest: medians, laws on the stored tables, determinism, save and load."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from equisift.operators import valuation as V
from equisift.sources.storage import work_path
from equisift.sources.tables import read_table


def test_fair_value_example(spark):
    df = spark.createDataFrame([("A", 20.0, 6.0, 100.0), ("B", 20.0, -2.0, 40.0), ("C", 20.0, 6.0, 0.0)],
                               "ticker string, predicted_pe double, eps double, current_price double")
    rows = {r.ticker: r for r in V.fair_value(df).collect()}
    assert math.isclose(rows["A"].fair_price, 120.0) and math.isclose(rows["A"].upside_downside_pct, 20.0)
    assert rows["B"].fair_price < 0 and rows["C"].upside_downside_pct is None


def test_medians_take_lower_middle(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "roce double")
    assert V.feature_medians(df, ["roce"]) == {"roce": 2.0}


def test_forest_laws_on_stored_tables(spark):
    inputs = read_table(spark, data_dir("sf0.1"), "valuation_inputs")
    model = V.train_pe_model(inputs)
    imp = model.importances()
    assert all(x >= 0 for x in imp) and math.isclose(sum(imp), 1.0, rel_tol=1e-9)
    labels = V.training_rows(inputs).agg(F.min("current_pe"), F.max("current_pe")).first()
    valued = V.pe_valuation(model, inputs).collect()
    assert len(valued) == inputs.count()
    for r in valued:
        assert r.predicted_pe is not None and labels[0] - 1e-9 <= r.predicted_pe <= labels[1] + 1e-9
        if r.eps is not None and r.eps != 0:
            assert (r.fair_price > 0) == (r.eps > 0)
        assert r.sector not in (None, "")


def test_retraining_gives_the_same_model(spark):
    inputs = read_table(spark, data_dir("sf0.1"), "valuation_inputs")
    a = {r.ticker: r.predicted_pe for r in V.predict_pe(V.train_pe_model(inputs), inputs).collect()}
    b = {r.ticker: r.predicted_pe for r in V.predict_pe(V.train_pe_model(inputs.repartition(3)), inputs).collect()}
    assert a == b


def test_save_and_load_predict_the_same(spark):
    inputs = read_table(spark, data_dir("sf0.1"), "valuation_inputs")
    model = V.train_pe_model(inputs)
    path = work_path(spark, "test_model", unique=True)
    V.save_pe_model(model, path)
    V.save_pe_model(model, path)  # replacing an earlier model is allowed
    loaded = V.load_pe_model(spark, path)
    assert loaded.features == model.features and loaded.medians == model.medians
    a = {r.ticker: r.predicted_pe for r in V.predict_pe(model, inputs).collect()}
    b = {r.ticker: r.predicted_pe for r in V.predict_pe(loaded, inputs).collect()}
    assert a == b


def test_evaluation_splits_every_training_row(spark):
    inputs = read_table(spark, data_dir("sf0.1"), "valuation_inputs")
    r = V.pe_model_evaluation(inputs).first()
    assert r.n_train + r.n_test == V.training_rows(inputs).count()
    assert r.n_test > 0 and r.rmse_model >= 0 and r.rmse_mean >= 0


def test_forest_beats_the_mean_on_held_out_rows(spark):
    # Made-up companies whose P/E depends on ROCE, margin and debt, plus noise and a few gaps.
    import random

    rng = random.Random(1)
    rows = []
    for i in range(600):
        roce, margin, debt = rng.uniform(5, 35), rng.uniform(4, 30), rng.uniform(0, 200)
        pe = 8 + 0.5 * roce + 0.3 * margin - 0.02 * debt + (roce > 20) * 6 + rng.gauss(0, 1.5)
        rows.append((f"C{i}.NS", None if i % 17 == 0 else roce, margin, debt, rng.uniform(50, 500), rng.uniform(300, 1200), pe))
    inputs = spark.createDataFrame(
        rows, "ticker string, roce double, margin double, debt double, reserves double, assets double, current_pe double"
    )
    r = V.pe_model_evaluation(inputs).first()
    assert r.n_train + r.n_test == 600
    assert r.rmse_model < r.rmse_mean


def test_undervalued_filter_is_strict(spark):
    df = spark.createDataFrame(
        [("A", 0.0), ("B", 0.1), ("C", float("nan")), ("D", None)], "ticker string, upside_downside_pct double"
    ).select("ticker", F.lit(1.0).alias("current_price"), F.lit(1.0).alias("fair_price"), "upside_downside_pct",
             F.lit(10.0).alias("current_pe"), F.lit(11.0).alias("predicted_pe"))
    assert [r.ticker for r in V.undervalued_filter(df).collect()] == ["B"]
