"""Calls that waited for a vehicle while later and less urgent calls got one first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwave.functions import sqltext as S
from callwave.workspace import saved

#: Priorities from the most urgent one down.
URGENCY = ("CRITICA", "ALTA", "MEDIA", "BAJA")
_DAY = 86_400_000_000
#: Calls are compared within days, days within spans of a thousand days, and those spans with one another.
_WIDTHS = (_DAY, 1000)
_CALL = ["since", "until", "urgency", "code"]


def _weight_below(y: np.ndarray, weight: np.ndarray, length: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, the weight of those among the first ``length`` points whose ``y`` is below ``limit``.

    The first points are put together from blocks of 1, 2, 4, ... points, each sorted by ``y``.
    """
    levels = np.unique(y)
    rank, limit, step = np.searchsorted(levels, y), np.searchsorted(levels, limit), len(levels) + 1
    total = np.zeros(len(length), np.int64)
    for bit in range(int(length.max(initial=0)).bit_length()):
        key = (np.arange(len(y)) >> bit) * step + rank
        order = np.argsort(key)
        key, sums = key[order], np.concatenate([[0], np.cumsum(weight[order])])
        asking = np.flatnonzero(length >> bit & 1)
        first = ((length[asking] >> bit) - 1) * step
        total[asking] += sums[np.searchsorted(key, first + limit[asking])] - sums[np.searchsorted(key, first)]
    return total


def _within_block(calls: pd.DataFrame) -> pd.DataFrame:
    """For each call of a block, the number of less urgent ones with a later ``since`` and an earlier ``y``:
    of all localities, and of its own."""
    code, codes = pd.factorize(calls["code"])
    urgency, weight, y = (calls[c].to_numpy() for c in ("urgency", "n", "y"))
    levels, since = np.unique(calls["since"].to_numpy(), return_inverse=True)
    latest_first, scopes = len(levels) - 1 - since, len(codes) + 1

    def keys(above: np.ndarray | int, scope: np.ndarray | int) -> np.ndarray:
        return (above * scopes + scope) * len(levels)

    at, key = [], []
    for above in range(len(URGENCY) - 1):
        less = np.flatnonzero(urgency > above)
        near = less[code[less] >= 0]
        at += [less, near]
        key += [keys(above, 0) + latest_first[less], keys(above, code[near] + 1) + latest_first[near]]
    at, key = np.concatenate(at), np.concatenate(key)
    order = np.argsort(key)
    at, key = at[order], key[order]

    def count(scope: np.ndarray | int) -> np.ndarray:
        start = keys(urgency, scope)
        ends = np.searchsorted(key, np.concatenate([start + latest_first, start]))
        found = _weight_below(y[at], weight[at], ends, np.concatenate([y, y]))
        return found[: len(y)] - found[len(y) :]

    return calls[_CALL].assign(overtaken_by=count(0), same=np.where(code >= 0, count(code + 1), 0))


def _overtaken(calls: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """``overtaken_by`` and ``same`` for distinct ``calls``, of which each stands for ``n``.

    Time is cut into blocks. A call that overtakes another one ends in the same block as that, or else
    starts in the same block, or else lies in blocks strictly between. The first two are counted within
    a block; the third is the same question again about calls counted by their blocks.
    """
    since, until = (F.expr(f"{c} div {widths[0]}" if widths else "0L") for c in ("since", "until"))

    def role(n: int, block: Column, y: Column) -> Column:
        return F.struct(F.lit(n).alias("role"), block.alias("block"), y.alias("y"))

    roles = F.array(role(0, until, F.col("until")), role(1, since, until)) if widths else F.array(role(0, until, F.col("until")))
    schema = "since long, until long, urgency int, code long, overtaken_by long, same long"
    inside = calls.select(*_CALL, "n", F.inline(roles)).groupBy("role", "block").applyInPandas(_within_block, schema)
    found = inside.groupBy(*_CALL).agg(F.sum("overtaken_by").alias("overtaken_by"), F.sum("same").alias("same"))
    if not widths:
        return found
    blocks = calls.groupBy(since.alias("since"), until.alias("until"), "urgency", "code").agg(F.sum("n").alias("n"))
    between = _overtaken(blocks, widths[1:]).toDF("_since", "_until", "_urgency", "_code", "_by", "_same")
    alike = (since == F.col("_since")) & (until == F.col("_until")) & (F.col("urgency") == F.col("_urgency")) & F.col("code").eqNullSafe(F.col("_code"))
    return found.join(between, alike).select(*_CALL, (F.col("overtaken_by") + F.col("_by")).alias("overtaken_by"), (F.col("same") + F.col("_same")).alias("same"))


def overtaken_calls(incidents: DataFrame) -> DataFrame:
    """Each incident that less urgent ones overtook: received later, dispatched earlier.

    ``OVERTAKEN_BY`` counts those of the whole city, ``SAME_LOCALITY`` those with the same known locality
    code. Incidents without a known priority, without both times, or dispatched no later than received take
    no part. Waits may have any length. No task holds more than the calls that began or ended on one day.
    """
    def micros(time: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), time)

    timed = incidents.where(F.col("PRIORIDAD_FINAL").isin(*URGENCY)).select(
        "NUMERO_INCIDENTE", "PRIORIDAD_FINAL", "CODIGO_LOCALIDAD",
        micros(F.expr(S.dispatch_time("RECEPCION"))).alias("since"), micros(F.col("FECHA_INICIO_DESPLAZAMIENTO_MOVIL")).alias("until"),
        (F.array_position(F.array(*map(F.lit, URGENCY)), F.col("PRIORIDAD_FINAL")) - 1).cast("int").alias("urgency"),
        F.col("CODIGO_LOCALIDAD").cast("long").alias("code"),
    )
    waits = saved(timed.where("until > since"))
    found = _overtaken(saved(waits.groupBy(*_CALL).agg(F.count("*").alias("n"))), _WIDTHS).where("overtaken_by > 0")
    same_call = [waits[c].eqNullSafe(found[c]) if c == "code" else waits[c] == found[c] for c in _CALL]
    return waits.join(found, same_call).select(
        "NUMERO_INCIDENTE", "PRIORIDAD_FINAL", "CODIGO_LOCALIDAD", ((waits["until"] - waits["since"]) / 60_000_000).alias("WAIT_MIN"),
        F.col("overtaken_by").alias("OVERTAKEN_BY"), F.col("same").alias("SAME_LOCALITY"),
    )
