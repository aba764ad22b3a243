import datetime as dt
import decimal
import math

from riskloom.sources.schemas import CARD_TXNS

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def card_rows(spark, rows):
    """Card transactions from (seq, batch_id, transaction_id, amount, merchant) tuples (made up)."""
    full = [(tid, batch, seq, amount, merchant, f"USER{seq % 3}", None, T0 + dt.timedelta(seconds=seq))
            for seq, batch, tid, amount, merchant in rows]
    return spark.createDataFrame(full, CARD_TXNS)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def sorted_rows(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def broadcast_joins(df):
    """The lines of the executed plan that join with a table sent to every executor."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
