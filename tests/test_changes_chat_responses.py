"""Change merging, chat assembly and response parsing on small hand-built rows."""

import datetime as dt

from callsight.operators import changes, chat, responses

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
CHANGE_SCHEMA = ("interaction_id bigint, action string, sequence bigint, changed_at timestamp, "
                 "date_created date, language string, country string, product string, category string, "
                 "damage_type string, transcript string")
ROW_SCHEMA = ("interaction_id bigint, date_created date, language string, country string, product string, "
              "category string, damage_type string, transcript string, loaded_at timestamp")


def image(text):
    return (dt.date(2024, 1, 1), "en", "US", "P", "C", None, text)


def test_upsert_latest_event_wins_whatever_the_order(spark):
    target = spark.createDataFrame(
        [(1, *image("old one"), T0), (1, *image("old one"), T0), (2, *image("keep me"), T0),
         (3, *image("delete me"), T0)], ROW_SCHEMA)
    events = [(1, "UPDATE", 5, T0, *image("new one")), (1, "UPDATE", 2, T0, *image("stale")),
              (1, "UPDATE", 5, T0, *image("new one")), (3, "DELETE", 1, T0, None, None, None, None, None,
                                                        None, None),
              (4, "INSERT", 0, T0, *image("brand new"))]
    for order in (events, list(reversed(events))):
        got = changes.upsert_interactions(target, spark.createDataFrame(order, CHANGE_SCHEMA)).collect()
        assert sorted((r.interaction_id, r.transcript) for r in got) == [
            (1, "new one"), (2, "keep me"), (4, "brand new")]


def test_dedupe_and_inserts_only(spark):
    events = spark.createDataFrame(
        [(1, "INSERT", 0, T0, *image("a")), (1, "INSERT", 0, T0, *image("a")), (1, "insert", 1, T0, *image("b"))],
        CHANGE_SCHEMA)
    assert changes.dedupe_events(events).count() == 2
    assert changes.inserts_only(events).count() == 2


def test_assemble_orders_dedupes_and_tags(spark):
    turns = spark.createDataFrame(
        [(7, 2, " agent", "Hello\nthere", T0, "chat"), (7, 1, "CUSTOMER", "Hi", T0, "chat"),
         (7, 1, "CUSTOMER", "Hi", T0, "chat"), (7, None, None, "late", T0, "email"),
         (7, 3, "bot", "", T0, "chat"), (8, 1, "agent", None, T0, "sms")],
        "session_id bigint, turn_no int, speaker string, body string, sent_at timestamp, channel string")
    out = chat.assemble_transcripts(turns).collect()
    assert len(out) == 1
    row = out[0]
    assert row.transcript == "Customer: Hi\nAgent: Hello\nthere\nUnknown: late"
    assert (row.n_turns, row.channel, row.started_at) == (3, "chat", T0)


def test_response_fields(spark):
    # Payloads made up for the test, covering the failure shapes of logged responses.
    rows = [(1, 10, "complete", "m", '{"choices":[{"messages":"hi"},{"messages":"no"}]}', T0),
            (2, 10, "complete", "m", '{"choices":[]}', T0),
            (3, 11, "classify", "m", '{\n "label": "Billing"\n}', T0),
            (4, 11, "classify", "m", "<html>502</html>", T0),
            (5, 12, "sentiment", "m", '{"score": -0.5}', T0),
            (6, 12, "sentiment", "m", '{"score": "0.5"}', T0),
            (7, 13, "complete", "m", None, T0),
            (8, 13, "complete", "m", 'null', T0),
            (9, 14, "complete", "m", '{"choices":[{"messages":"caf\\u00e9"', T0)]
    df = spark.createDataFrame(rows, "response_id bigint, interaction_id bigint, task string, model string, "
                                     "payload string, received_at timestamp")
    got = {r.response_id: (r.answer, r.score) for r in responses.extract_response_field(df).collect()}
    assert got == {1: ("hi", None), 2: (None, None), 3: ("Billing", None), 4: (None, None),
                   5: (None, -0.5), 6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None)}
