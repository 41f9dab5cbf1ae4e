"""Edit sessions of made-up users, against a plain loop over their events."""

import random

from changestream.operators.events import timed_events
from changestream.operators.sessions import edit_sessions
from conftest import event, secs, topic_frame


def plain_sessions(times):
    runs = []
    for t in sorted(times):
        if runs and t - runs[-1][-1] < 60:
            runs[-1].append(t)
        else:
            runs.append([t])
    return [(r[0], r[-1], len(r), max(sum(t <= u < t + 60 for u in r) for t in r)) for r in runs]


def test_sessions_cross_hours(spark):
    rng = random.Random(5)
    users = {
        "exact": [0, 60, 119, 119, 178],  # 60 seconds apart is a new session
        "hour": [3541, 3599, 3600, 3659, 3720],
        "busy": list(range(3000, 11_000, 59)),  # one session over four hours
        "edge": [3540, 3600, 7199, 7200, 7260],
        None: [rng.randrange(0, 20_000) for _ in range(400)],
    }
    payloads = [event(i, user, 0, t) for user, times in users.items() for i, t in enumerate(times)]
    rows = edit_sessions(timed_events(topic_frame(spark, payloads), ("user",))).collect()
    for user, times in users.items():
        got = sorted((secs(r.first_edit), secs(r.last_edit), r.edits, r.peak_edits_per_min) for r in rows if r.user == user)
        assert got == plain_sessions(times), user


def test_no_events(spark):
    assert edit_sessions(timed_events(topic_frame(spark, ["null"]), ("user",))).collect() == []
