"""Connected components, and the tables that are broadcast on the way."""

from unittest import mock

from forgepulse.llm import components
from forgepulse.llm.tables import small_side


def test_tied_links_need_no_pass(spark):
    links = spark.createDataFrame([(1, n) for n in range(2, 9)] + [(10, 11)], "a long, b long")
    with mock.patch.object(components, "written", side_effect=components.written) as written:
        found = {tuple(r) for r in components.connected_components(links).collect()}
    assert found == {(n, 1) for n in range(1, 9)} | {(10, 10), (11, 10)}
    assert written.call_count == 1


def test_chains_rings_and_shared_neighbours(spark):
    chain = [(n, n + 1) for n in range(1, 20)]
    ring = [(30, 32), (32, 31), (31, 33), (33, 30)]
    shared = [(42, 40), (42, 41), (43, 41), (43, 43), (50, 50)]
    links = spark.createDataFrame(chain + ring + shared, "a long, b long")
    assert dict(components.connected_components(links).collect()) == (
        {n: 1 for n in range(1, 21)} | {n: 30 for n in range(30, 34)} | {n: 40 for n in range(40, 44)})


def test_wide_tables_are_broadcast_up_to_fewer_rows(spark, capsys):
    rows = spark.range(400_000)

    def is_broadcast(frame):
        small_side(frame).explain("extended")
        return "broadcast" in capsys.readouterr().out

    assert is_broadcast(rows)
    assert not is_broadcast(rows.selectExpr("id", "id as a", "id as b"))
