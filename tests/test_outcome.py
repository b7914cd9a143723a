from rowtide.operators.outcome import client_events, outcome_by_group

# Event bodies made up for the test; the odd ones are malformed on purpose.
BODIES = [
    ('{"client_id": 1, "type": "Buy "}', (1, "Buy ")),
    ('  {"type":"a\\u0062", "client_id":1, "more":{"type":"x"}} ', (1, "ab")),
    ('{"client_id":9,"client_id":2,"type":"x","type":5}', (2, None)),
    ('{"client_id":2}', (2, None)),
    ('{"client_id":2,"type":null}', (2, None)),
    ('{"client_id":2,"client_id":"2"}', None),
    ('{"client_id":2.0}', None),
    ('{"client_id":2e0}', None),
    ('{"client_id":true}', None),
    ('{"client_id":99999999999999999999}', None),
    ('{"client_id":2,"type":"cut', None),
    ('{"client_id":2} and more', None),
    ('{"client_id":2}}', None),
    ('{"client_id":2},"x":{"y":1}', None),
    ('{"client_id":1},"event":{"client_id":2}', None),
    ('{"client_id":2},"whole":true', None),
    ("{'client_id':2}", None),
    ('[{"client_id":2}]', None),
    ("plain text", None),
    ("", None),
    (None, None),
]


def test_only_whole_objects_with_a_whole_client_id_count(spark):
    for body, want in BODIES:
        got = client_events(spark.createDataFrame([(body,)], "payload string")).collect()
        assert [tuple(r) for r in got] == ([] if want is None else [want]), body


def test_outcome_counts_events_and_clients_against_the_group(spark):
    split = spark.createDataFrame([(1, 1, True), (2, 2, False), (3, 2, False)], "client_id long, split_id long, is_contact boolean")
    events = client_events(spark.createDataFrame([(b,) for b, _ in BODIES], "payload string"))
    assert {tuple(r) for r in outcome_by_group(split, events).collect()} == {
        (1, True, "Buy ", 1, 1, 1, 1.0), (1, True, "ab", 1, 1, 1, 1.0), (2, False, None, 3, 1, 2, 1.5),
    }
