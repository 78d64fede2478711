"""Stateful processing of shrinkage requests: one keyed state per stock cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from icehouse.functions.rules import BAG_SIZES
from icehouse.plans.admission import decide_run

_REQUEST = "request_id bigint, pool string, tamano_kg int, cantidad_bolsas int, comentarios string, solicitado timestamp"
ADMISSION_SCHEMA = f"{_REQUEST}, accepted boolean, stock_before bigint"
ADMISSION_FIELDS = [field.split()[0] for field in ADMISSION_SCHEMA.split(", ")]
# Waiting requests lie in the state store as numbers and text only.
_WAITING = "arrived bigint, request_id bigint, pool string, tamano_kg int, cantidad_bolsas int, comentarios string, solicitado bigint"
# Columns with nulls come as fractions from the state store's and the feed's batches.
_WHOLE = {name: "Int64" for name in ("arrived", "request_id", "tamano_kg", "cantidad_bolsas", "solicitado")}
_WAITING_FIELDS = [field.split()[0] for field in _WAITING.split(", ")]


def cell_name(pool: str, size: str) -> Column:
    """Name of the stock cell, or an empty text for sizes that have no stock."""
    return F.when(F.col(size).isin(list(BAG_SIZES)), F.concat_ws(" ", pool, size)).otherwise(F.lit(""))


class AdmissionProcessor(StatefulProcessor):
    """Keeps the stock of a cell and the requests that the watermark has not passed.

    Input rows are requests, or orders to the cell: one with an opening stock
    starts it, one without decides everything that waits.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stock = handle.getValueState("stock", "bags bigint")
        self.waiting = handle.getListState("waiting", _WAITING)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests, decide_all = [], False
        for batch in rows:
            told = batch["is_order"].astype(bool)
            opening = batch.loc[told, "opening"]
            if opening.notna().any():
                self.stock.update((int(opening.dropna().iloc[0]),))
            decide_all |= bool(opening.isna().any())
            requests.append(batch.loc[~told])
        asked = pd.concat(requests)
        if not key[0]:
            # No stock, so every request is refused whatever the order.
            if len(asked):
                seen = asked["tamano_kg"].where(asked["tamano_kg"].isna(), 0)
                yield self._decided(asked.assign(accepted=False, stock_before=seen))
            return
        if len(asked):
            moments = asked["solicitado"].astype("datetime64[us]").astype("int64")
            self.waiting.appendList(self._rows(asked.assign(solicitado=moments)))
            self.handle.registerTimer(int(asked["arrived"].min()) // 1000)
        if decide_all:
            yield from self._decide(None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._decide(timerValues.getCurrentWatermarkInMs() * 1000)

    def _decide(self, until: int | None) -> Iterator[pd.DataFrame]:
        """Decide the waiting requests that arrived before ``until`` in arrival order."""
        held = pd.DataFrame(list(self.waiting.get()), columns=_WAITING_FIELDS).astype(_WHOLE)
        due = held["arrived"].notna() if until is None else held["arrived"] < until
        ready = held[due].sort_values(["arrived", "request_id"])
        rest = held[~due]
        if len(rest):
            self.handle.registerTimer(int(rest["arrived"].min()) // 1000 + 1)
        if not len(ready):
            return
        self.waiting.clear()
        if len(rest):
            self.waiting.put(self._rows(rest))
        left = self.stock.get()[0] if self.stock.exists() else 0
        bags = ready["cantidad_bolsas"].to_numpy(dtype="float64", na_value=float("nan"))
        accepted, before, left = decide_run(bags, int(left))
        self.stock.update((int(left),))
        moments = pd.to_datetime(ready["solicitado"].astype("int64"), unit="us")
        yield self._decided(ready.assign(accepted=accepted, stock_before=before, solicitado=moments))

    @staticmethod
    def _rows(requests: pd.DataFrame) -> list[tuple]:
        """Requests as rows of the state store."""
        plain = requests[_WAITING_FIELDS].astype(_WHOLE).astype(object)
        return list(plain.where(plain.notna(), None).itertuples(index=False, name=None))

    @staticmethod
    def _decided(rows: pd.DataFrame) -> pd.DataFrame:
        whole = {"tamano_kg": "Int32", "cantidad_bolsas": "Int32", "stock_before": "Int64"}
        return rows[ADMISSION_FIELDS].astype(whole).reset_index(drop=True)

    def close(self) -> None:
        pass
