"""Plan ranking, revision history and late uploads, checked against a brute-force replay in Python.

Upload rows are made up for the tests.
"""

import datetime as dt
import random

import pytest

from pathcast import queries as Q
from workbook_fixtures import golden_sheets, sheet_cells, write_tables


def made_up_uploads(seed: int, n: int = 40):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        utility = rng.choice(["U1", "U2"])
        plan = rng.choice(["Plan A", "Plan A ", "Plan B"])
        revision = rng.randint(1, 4)
        sent = base + dt.timedelta(hours=rng.randint(0, 2000))
        received = sent + dt.timedelta(hours=rng.choice([0, 1, 300]))
        rows.append((1000 + i, 9000 + i, utility, plan, revision, f"/landing/{i}.xlsx", sent, received, None, None))
    rows += rows[:5]  # repeated notifications
    return rows


def replay(rows):
    """Brute force: walk distinct uploads in receipt order, tracking each plan's best rank."""
    distinct = {r[0]: r for r in rows}
    order = sorted(distinct.values(), key=lambda r: (r[7], r[0]))
    best, became, late = {}, [], []
    for r in order:
        plan = (r[2], r[3])
        rank = (r[4], r[7], r[0])
        if plan not in best or rank > best[plan][0]:
            best[plan] = (rank, r)
            became.append(r)
        else:
            late.append((r[0], best[plan][1][0]))
    return best, became, late


@pytest.fixture(scope="module", params=[1, 2])
def uploads_folder(request, tmp_path_factory):
    rows = made_up_uploads(request.param)
    folder = str(tmp_path_factory.mktemp(f"uploads{request.param}"))
    cells = sheet_cells(9000, golden_sheets()) + sheet_cells(9003, golden_sheets())
    write_tables(folder, cells, uploads=rows)
    return folder, rows


def test_current_revision(spark, uploads_folder):
    folder, rows = uploads_folder
    best, _, _ = replay(rows)
    got = {(r.utility_code, r.plan_name): r.upload_id for r in Q.current_revision_upsert(spark, folder).collect()}
    assert got == {plan: v[1][0] for plan, v in best.items()}
    again = {(r.utility_code, r.plan_name): r.upload_id for r in Q.current_revision_upsert(spark, folder).collect()}
    assert again == got


def test_history_and_late_partition_uploads(spark, uploads_folder):
    folder, rows = uploads_folder
    best, became, late = replay(rows)
    history = Q.plan_revision_history(spark, folder).collect()
    assert sorted(r.upload_id for r in history) == sorted(r[0] for r in became)
    out = Q.out_of_order_uploads(spark, folder).collect()
    assert sorted((r.upload_id, r.current_upload_id) for r in out) == sorted(late)
    open_rows = {(r.utility_code, r.plan_name): r.upload_id for r in history if r.valid_to is None}
    assert open_rows == {plan: v[1][0] for plan, v in best.items()}


def test_undecoded_uploads(spark, uploads_folder):
    folder, rows = uploads_folder
    got = {r.upload_id for r in Q.undecoded_uploads(spark, folder).collect()}
    expected = {r[0] for r in rows if r[1] not in (9000, 9003)}
    assert got == expected


def test_workbook_catalog_covers_cells_and_uploads(spark, uploads_folder):
    folder, rows = uploads_folder
    catalog = {r.workbook_id: r for r in Q.workbook_catalog(spark, folder).collect()}
    assert set(catalog) == {r[1] for r in rows} | {9000, 9003}
    assert catalog[9000].load_status == "ok"
    undecoded = [r for r in catalog.values() if r.n_cells == 0]
    assert all(r.load_status == "undecoded" for r in undecoded)


@pytest.mark.parametrize("chunks", [1, 3, 64])
def test_chunked_receipt_scan_matches_replay(spark, chunks):
    from pathcast.plans import uploads as U
    from test_streaming import upload_frame
    frame = upload_frame(5)
    rows = [tuple(r) for r in frame.itertuples(index=False)]
    best, became, late = replay(rows)
    df = spark.createDataFrame(frame)
    history = U.plan_revision_history(df, chunks).collect()
    assert sorted(r.upload_id for r in history) == sorted(r[0] for r in became)
    by_plan = {}
    for r in sorted(became, key=lambda r: (r[7], r[0])):
        by_plan.setdefault((r[2], r[3]), []).append(r)
    expected_to = {}
    for seq in by_plan.values():
        for a, b in zip(seq, seq[1:] + [None]):
            expected_to[a[0]] = None if b is None else b[7]
    assert {r.upload_id: r.valid_to for r in history} == expected_to
    out = U.out_of_order_uploads(df, chunks).collect()
    assert sorted((r.upload_id, r.current_upload_id) for r in out) == sorted(late)
