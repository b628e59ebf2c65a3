"""Versions, back test, migration and drift of the risk models, checked by what must hold between them."""

import threading

import pytest
from scorewise.operators.snapshots import month_ends, rfm_snapshots
from scorewise.plans import portfolio, training
from scorewise.plans.store import model_store
from scorewise.sources.tables import read_transactions


@pytest.fixture(scope="module")
def versions(spark, small_dir):
    return portfolio.retrain_risk_models(spark, small_dir).orderBy("as_of").collect()


def test_versions_rise_and_the_latest_is_in_production(spark, small_dir, versions):
    made = [r for r in versions if r.version]
    assert len(versions) == 4 and [r.version for r in made] == list(range(1, len(made) + 1)) and len(made) >= 2
    assert [r.stage for r in made] == ["Archived"] * (len(made) - 1) + ["Production"]
    assert all(0 <= r.roc_auc <= 1 for r in made)
    assert {(r.roc_auc, r.stage) for r in versions if not r.version} <= {(None, "Failed")}
    assert portfolio.retrain_risk_models(spark, small_dir).orderBy("as_of").collect() == versions


def test_an_old_version_loads_and_scores_alike_while_a_new_one_is_saved(spark, small_dir, versions, tmp_path):
    tx = read_transactions(spark, small_dir)
    instants = month_ends(tx)
    customers = rfm_snapshots(tx, instants[3:]).drop("as_of").persist()
    store = portfolio.ModelVersions(spark, str(tmp_path))
    store.add(tx, customers, instants[0])
    score = lambda: sorted(map(tuple, portfolio._scored(store.load(1), customers, "CustomerId").collect()))
    before = score()
    saving = threading.Thread(target=store.add, args=(tx, customers, instants[1]))
    saving.start()
    assert score() == before
    saving.join()
    assert score() == before and store.rows().count() == 2
    with pytest.raises(FileNotFoundError):
        store.load(3)


def test_a_snapshot_without_enough_customers_keeps_its_row(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    instants = month_ends(tx)
    customers = rfm_snapshots(tx, instants[3:]).drop("as_of").persist()
    store = portfolio.ModelVersions(spark, str(tmp_path))
    store.add(tx, customers.limit(2), instants[0])
    store.add(tx, customers, instants[3])
    assert [(r.version, r.n_customers > 2) for r in store.rows().orderBy("as_of").collect()] == [(None, False), (1, True)]


def test_runs_at_the_same_time_give_versions_in_order_and_free_their_rows(spark, small_dir, tmp_path):
    tx = read_transactions(spark, small_dir)
    instants = month_ends(tx)
    customers = rfm_snapshots(tx, instants[3:]).drop("as_of")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    store = portfolio.ModelVersions(spark, str(tmp_path))
    store.add_all(tx, [(instants[0], customers), (instants[1], customers.limit(2)), (instants[2], customers)])
    assert [r.version for r in store.rows().orderBy("as_of").collect()] == [1, None, 2]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= kept


def test_migration_adds_up_from_month_to_month(spark, small_dir, versions):
    moves = {}
    for r in portfolio.risk_migration(spark, small_dir).collect():
        moves.setdefault(r.as_of, {})[r.from_category, r.to_category] = r.n_customers
    months = [moves[k] for k in sorted(moves)]
    sizes = [v.n_customers for v in versions]
    assert len(months) == 3 and all(len(m) == 6 for m in months)
    for k, m in enumerate(months):
        assert sum(m.values()) == sizes[k + 1]
        assert sum(n for (a, _), n in m.items() if a != "New") == sizes[k]
        if k:
            for c in (portfolio.LOW, portfolio.HIGH):
                assert sum(n for (_, b), n in months[k - 1].items() if b == c) == sum(n for (a, _), n in m.items() if a == c)


def test_drift_compares_each_day_with_the_training_customers(spark, small_dir):
    rows = portfolio.score_drift_report(spark, small_dir).toPandas()
    for _, day in rows.groupby("day"):
        assert sorted(day.band) == list(range(10)) and day.n_scores.sum() == day.n_day.iloc[0]
        assert day.share.sum() == pytest.approx(1) and day.training_share.sum() == pytest.approx(1)
        assert day.drift.to_list() == pytest.approx([abs(day.share - day.training_share).sum() / 2] * 10)
    tx = read_transactions(spark, small_dir)
    split = training.split_customers(spark, tx, model_store(spark, tx))
    model, _, _ = training.load_winner(spark, training.ensure_models(spark, tx))
    p = portfolio._scored(model, split.where("split = 'train'"), "CustomerId").toPandas().p
    assert rows[rows.band == 0].training_share.iloc[0] == pytest.approx((p < 0.1).mean())
