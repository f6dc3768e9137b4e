"""Batched lookups: retries, reply alignment, and reruns that ask only for what is pending."""

from paperlake.operators import citations as CI
from paperlake.operators import enrich as EN


class FakeService:
    """A made-up citation service for the test: throttles, fails and forgets on purpose."""

    def __init__(self, throttle_first=1, broken=(), unknown=()):
        self.throttle_first = throttle_first
        self.broken = set(broken)
        self.unknown = set(unknown)
        self.calls = 0

    def lookup(self, keys):
        self.calls += 1
        if self.calls <= self.throttle_first:
            raise EN.RetryableError("429")
        if self.broken & set(keys):
            raise ValueError("bad reply")
        return [None if k in self.unknown else len(k) * 10 for k in keys]


def test_retry_waits_longer_each_time():
    waits = []
    service = FakeService(throttle_first=2)
    assert EN.lookup_with_retry(service, ["a", "bb"], max_tries=5, wait_s=2.0, sleep=waits.append) == [10, 20]
    assert waits == [2.0, 4.0]


def test_retries_run_out():
    waits = []
    assert EN.lookup_with_retry(FakeService(throttle_first=9), ["a"], max_tries=3, wait_s=1.0,
                                sleep=waits.append) is None
    assert waits == [1.0, 2.0]


def test_replies_and_rerun(spark, tmp_path):
    log_path = str(tmp_path / "replies")
    papers = spark.createDataFrame([(f"2401.{i:05d}",) for i in range(12)] + [("2401.00003",)], "id string")
    given = spark.createDataFrame(
        [("2401.00000", 5, "ok"), ("2401.00001", None, "failed"), ("2401.00002", None, "failed"),
         ("2401.00002", 7, "ok"), ("2401.00004", None, "not_found")],
        "id string, citation_count bigint, status string").selectExpr(
        "id", "citation_count", "status", "timestamp'2024-01-01 00:00:00' as fetched_at")
    service = FakeService(throttle_first=1, broken={"2401.00005"}, unknown={"2401.00006"})
    pending = CI.pending_citation_ids(papers, given)
    assert sorted(r["id"] for r in pending.collect()) == [f"2401.{i:05d}" for i in (1, 3, 5, 6, 7, 8, 9, 10, 11)]
    log = EN.backfill(pending, service, log_path, batch_size=1, concurrency=1, wait_s=0.0)
    got = {r["id"]: (r["status"], r["citation_count"]) for r in log.collect()}
    assert got["2401.00001"] == ("ok", 100)
    assert got["2401.00005"] == ("failed", None)
    assert got["2401.00006"] == ("not_found", None)
    assert len(got) == 9 and log.count() == 9
    # A rerun asks only for the id whose every attempt failed.
    again = CI.pending_citation_ids(papers, given.unionByName(EN.read_replies(spark, log_path)))
    assert [r["id"] for r in again.collect()] == ["2401.00005"]
    log2 = EN.backfill(again, FakeService(throttle_first=0), log_path, concurrency=1)
    assert log2.count() == 10
    done = CI.pending_citation_ids(papers, given.unionByName(log2))
    assert done.count() == 0


class ClockService:
    """A made-up service for the test that answers every key with the call time in milliseconds."""

    def lookup(self, keys):
        import time

        return [int(time.time() * 1000)] * len(keys)


def test_tasks_pause_between_batches(spark):
    keys = spark.createDataFrame([(f"2401.{i:05d}",) for i in range(7)], "id string")
    replies = EN.fetch_in_batches(keys, ClockService(), batch_size=3, concurrency=1, pause_s=0.3)
    calls = sorted({r["citation_count"] for r in replies.collect()})
    assert len(calls) == 3
    assert all(later - earlier >= 300 for earlier, later in zip(calls, calls[1:]))
