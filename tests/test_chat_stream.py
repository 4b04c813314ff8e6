"""Chat sessions that a stream emitted, completed by those it still held open."""

import datetime as dt

from callsight.streaming.chat import stream_sessions, with_open_sessions


def test_a_late_message_does_not_double_a_session(spark):
    def at(hour, minute):
        return dt.datetime(2024, 5, 1, hour, minute, tzinfo=dt.timezone.utc)

    # Chat turns made up for this test. The stream dropped session 1's first message, which came too late.
    late = [(1, 1, "customer", "too late", at(9, 50), "chat")]
    on_time = [(1, 2, "agent", "hello", at(10, 0), "chat"), (1, 3, "customer", "thanks", at(10, 20), "chat")]
    still_open = [(1, 4, "customer", "again", at(12, 0), "chat"), (2, 1, "customer", "hi", at(12, 5), "sms")]
    schema = "session_id long, turn_no int, speaker string, body string, sent_at timestamp, channel string"
    emitted = stream_sessions(spark.createDataFrame(on_time, schema))
    found = with_open_sessions(emitted, spark.createDataFrame(late + on_time + still_open, schema)).collect()
    assert sorted((r.session_id, r.transcript) for r in found) == [
        (1, "Agent: hello\nCustomer: thanks"), (1, "Customer: again"), (2, "Customer: hi")]
