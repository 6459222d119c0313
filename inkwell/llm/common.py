"""Helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from the written table, so they do not repeat the
    work and survive the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls in ``fold`` of ``folds``; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def text_bytes(text_col: str) -> Column:
    """The text as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


SIEVE_BITS = 1 << 26


class Sieve:
    """A test that is true for all ids it was made of, and false for most others."""

    def __init__(self, bits: Broadcast):
        self._bits = bits

    @staticmethod
    def place(id_col: str) -> Column:
        """What :meth:`holds` needs to know of an id."""
        return F.pmod(F.xxhash64(F.col(id_col)), F.lit(SIEVE_BITS))

    def holds(self, places: np.ndarray) -> np.ndarray:
        """The test for code that has the rows in Python already, where a column would need a second Python process."""
        return (self._bits.value[places >> 6] >> (places & 63)) & 1 == 1

    def __call__(self, id_col: str) -> Column:
        @F.pandas_udf("boolean")
        def perhaps(places: pd.Series) -> pd.Series:
            return pd.Series(self.holds(places.to_numpy()))

        return perhaps(self.place(id_col))


def sieve(ids: DataFrame, id_col: str) -> Sieve:
    """The :class:`Sieve` of all ids in ``ids``.

    Rows that fail it can skip a join with ``ids``, so their texts need no
    shuffle.  The ids become a bitmap of fixed size (8 MB), whatever their
    number; with more ids the test only spares fewer rows.
    """
    place = Sieve.place(id_col)
    words = (ids.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    table = np.zeros(SIEVE_BITS // 64, np.int64)
    table[words["word"]] = words["bits"]
    return Sieve(ids.sparkSession.sparkContext.broadcast(table))
