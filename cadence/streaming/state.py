"""Per-user session state for the streamed session windows.

Kept free of Spark imports so Python workers load it cheaply.
"""

from __future__ import annotations

SESSION_STATE = "starts array<bigint>, ends array<bigint>, actions array<bigint>, plays array<bigint>"
SESSION_OUT = "user_id int, start_ts bigint, end_ts bigint, actions bigint, plays bigint"


def merge_sessions(sessions: list[list[int]], rows: list[tuple[int, int]], gap: int) -> list[list[int]]:
    """Fold rows (ts, is_play) into sessions [start, end, actions, plays].

    A row joins every session it lies within ``gap`` of (a gap of more than
    ``gap`` separates sessions; equal times never split), merging them.
    """
    out = [list(x) for x in sessions]
    for ts, is_play in rows:
        near = [s for s in out if s[0] - gap <= ts <= s[1] + gap]
        merged = [ts, ts, 1, is_play]
        for s in near:
            merged = [min(merged[0], s[0]), max(merged[1], s[1]), merged[2] + s[2], merged[3] + s[3]]
            out.remove(s)
        out.append(merged)
    # A grown session may now reach a neighbour; merge until stable.
    out.sort()
    result: list[list[int]] = []
    for s in out:
        if result and s[0] - result[-1][1] <= gap:
            last = result[-1]
            result[-1] = [last[0], max(last[1], s[1]), last[2] + s[2], last[3] + s[3]]
        else:
            result.append(s)
    return result


def session_state_function(gap: int):
    import pandas as pd

    def fn(key, batches, state):
        (user,) = key
        sessions = []
        if state.exists:
            st = state.get
            sessions = [list(x) for x in zip(st[0], st[1], st[2], st[3])]
        known = {tuple(s) for s in sessions}
        rows = []
        for pdf in batches:  # none when only time has passed
            rows.extend(zip(pdf["ts"].astype("int64").tolist(), pdf["is_play"].astype("int64").tolist()))
        sessions = merge_sessions(sessions, sorted(rows), gap)
        watermark = state.getCurrentWatermarkMs()
        # No row that still counts can reach a session this old, so it is final and leaves the state.
        closed = [s for s in sessions if s[1] + gap < watermark]
        still_open = [s for s in sessions if s[1] + gap >= watermark]
        if still_open:
            state.update(tuple(list(c) for c in zip(*still_open)))
            state.setTimeoutTimestamp(min(s[1] for s in still_open) + gap + 1)
        elif state.exists:
            state.remove()
        emitted = closed + [s for s in still_open if tuple(s) not in known]
        yield pd.DataFrame(
            {
                "user_id": [user] * len(emitted),
                "start_ts": [s[0] for s in emitted],
                "end_ts": [s[1] for s in emitted],
                "actions": [s[2] for s in emitted],
                "plays": [s[3] for s in emitted],
            }
        )

    return fn
