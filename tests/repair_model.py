"""Plain-Python model of the plan-and-backfill rounds, used as the brute-force answer in tests."""

from __future__ import annotations

LOOKBACK_MS = 604_800_000
TOLERANCE = 1000


def python_repair(rows, listed, max_rounds=20, lookback=LOOKBACK_MS, tolerance=TOLERANCE):
    """{chain: (rounds, gap_block, tip, level)} after plan-and-backfill rounds over (chain, block, ts) rows.

    The upstream offers every planned block, stamped with the chain's newest time before repair.
    """
    rows = list(rows)
    newest = {}
    for c, b, ts in rows:
        if ts is not None:
            newest[c] = max(newest.get(c, ts), ts)

    def check():
        out = {}
        for c in listed:
            mine = [(b, ts) for cc, b, ts in rows if cc == c and b is not None]
            if not mine:
                out[c] = (None, None, "NO_DATA")
                continue
            present = {b for b, _ in mine}
            tip = max(present)
            timed = [ts for _, ts in mine if ts is not None]
            top = max(timed) if timed else None
            starts = [b + 1 for b, ts in mine if top is not None and ts is not None and ts > top - lookback and b + 1 not in present]
            gap = min(starts) if starts else None
            level = "ERROR" if gap is not None and tip - gap > tolerance else "INFO"
            out[c] = (gap, tip, level)
        return out

    rounds = {c: 0 for c in listed}
    for _ in range(max_rounds):
        status = check()
        errors = [c for c, (_, _, lvl) in status.items() if lvl == "ERROR"]
        if not errors:
            break
        for c in errors:
            gap = status[c][0]
            present = {b for cc, b, _ in rows if cc == c and b is not None}
            upto = min(b for b in present if b > gap)
            rows.extend((c, b, newest[c]) for b in range(gap, upto) if b not in present)
            rounds[c] += 1
    return {c: (rounds[c], *check()[c]) for c in listed}


