"""Small synthetic tracks with known route measures, built by each test."""

import datetime

BASE = datetime.datetime(2024, 1, 1, 10, 0, 0)


def track(n, x=lambda i: 0.0, y=lambda i: 0.5 * i, t=lambda i: 0.1 * i, drill="Drive 1",
          player="100", session="S1", null_x_at=()):
    """Rows of one player's frames: frame ``i`` at ``t(i)`` seconds, position ``(x(i), y(i))``."""
    rows = []
    for i in range(n):
        ts = BASE + datetime.timedelta(microseconds=round(t(i) * 1e6))
        rows.append((session, player, drill, ts.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3],
                     None if i in null_x_at else float(x(i)), float(y(i)), 1.0, 0.0, 0.0))
    return rows


def gap_after(k, extra):
    return lambda i: 0.1 * i + (extra if i >= k else 0.0)
