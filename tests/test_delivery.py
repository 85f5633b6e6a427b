"""Delivery with retries, run by run."""

import datetime as dt

from spendlens.plans.delivery import ATTEMPTS, deliver_due, through
from spendlens.session import work_dir
from spendlens.sources import sinks

START = dt.datetime(2024, 2, 1, 9)
SCHEMA = "message_id string, queued_at timestamp_ntz, channel string, target string, message string, payload string"


def after(minutes):
    return START + dt.timedelta(minutes=minutes)


def sender(message, at):
    """A made-up network: one target never answers, one does from 9:10 on, and one breaks the sender."""
    if message["target"] == "broken":
        raise ValueError("no such host")
    late = message["target"] == "late" and at < after(10)
    return ("failed" if late or message["target"] == "down" else "sent"), ""


def test_failed_messages_are_tried_again_and_given_up(spark):
    ledger = f"{work_dir(spark, 'test-delivery')}/attempts"
    rows = [(t, START, "webhook", t, "text", None) for t in ("up", "late", "down", "broken")] + [("later", after(200), "webhook", "up", "text", None)]
    messages = spark.createDataFrame(rows, SCHEMA)

    def run(minutes):
        state = deliver_due(messages, ledger, sender, after(minutes))
        return {r.message_id: (r.attempts, r.status, r.next_attempt_at) for r in state.collect()}

    first = run(0)
    assert first == {"up": (1, "sent", None), "late": (1, "waiting", after(15)), "down": (1, "waiting", after(15)), "broken": (1, "waiting", after(15)),
                     "later": (0, "waiting", after(200))}
    assert run(0) == run(14) == first  # nothing is due
    assert run(20)["late"] == (2, "sent", None)
    assert run(80)["down"] == (3, "waiting", after(320))
    last = run(400)
    assert last["down"] == last["broken"] == (4, "given_up", None) and last["later"] == (1, "sent", None)
    attempts = sinks.read_if_present(spark, ledger, ATTEMPTS).collect()
    assert len(attempts) == 12 and any("no such host" in r.detail for r in attempts)


def test_catching_up_makes_each_attempt_when_it_was_due(spark):
    messages = spark.createDataFrame([("a", START, "webhook", "down", "text", None), ("b", START, "webhook", "late", "text", None)], SCHEMA)
    state = deliver_due(messages, f"{work_dir(spark, 'test-catch-up')}/attempts", sender, after(100), catch_up=True)
    assert {(r.message_id, r.attempts, r.last_attempt_at, r.next_attempt_at) for r in state.collect()} == {
        ("a", 3, after(75), after(315)), ("b", 2, after(15), None)}


def test_a_transport_can_be_the_sender(spark):
    messages = spark.createDataFrame([("a", START, "email", "x@example.org", "text", None)], SCHEMA)
    state = deliver_due(messages, f"{work_dir(spark, 'test-transport')}/attempts", through(sinks.log_transport), START)
    assert state.first().status == "sent"
