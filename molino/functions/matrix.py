"""Decoding MLlib's stored matrix and vector structs with Catalyst expressions.

A saved logistic-regression model stores its weights as a matrix struct
``(type, numRows, numCols, colPtrs, rowIndices, values, isTransposed)`` and its
intercepts as a vector struct ``(type, size, indices, values)``; type 1 is
dense and type 0 sparse.  Row ``r`` of the matrix holds the weights of class
``r`` (one row for a binomial model).

* Dense: the value at (r, j) is ``values[r * numCols + j]`` when
  ``isTransposed`` (row-major), else ``values[j * numRows + r]``.
* Sparse, ``isTransposed`` (compressed rows): row r holds entries
  ``colPtrs[r] .. colPtrs[r+1]-1`` whose column is ``rowIndices[k]``.
* Sparse, not transposed (compressed columns): column j holds entries
  ``colPtrs[j] .. colPtrs[j+1]-1`` whose row is ``rowIndices[k]``.
* Absent sparse entries are 0.

Everything here is higher-order array functions on one row, so decoding runs
in the JVM next to the scan; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DENSE = 1
SPARSE = 0
CELLS = "array<struct<class_index:int,position:int,weight:double>>"


def _range(n: Column) -> Column:
    """[0, 1, ..., n-1]; empty when n <= 0 or NULL."""
    return F.when(n > F.lit(0), F.sequence(F.lit(0), n - F.lit(1))).otherwise(F.array().cast("array<int>"))


def _dense_cells(m: Column, n_features: Column) -> Column:
    """Cells of a dense matrix, row by row."""

    def weight(r: Column, j: Column) -> Column:
        by_row = F.get(m["values"], r * m["numCols"] + j)
        return F.when(m["isTransposed"], by_row).otherwise(F.get(m["values"], j * m["numRows"] + r))

    return F.flatten(
        F.transform(
            _range(m["numRows"]), lambda r: F.transform(_range(n_features), lambda j: _cell(r, j, weight(r, j)))
        )
    )


def _sparse_cells(m: Column, n_features: Column) -> Column:
    """The stored cells of a sparse matrix, each read once, and a zero for every other place."""
    ptrs, by_row = m["colPtrs"], m["isTransposed"]

    def entries(outer: Column) -> Column:
        start = F.get(ptrs, outer)
        length = F.get(ptrs, outer + F.lit(1)) - start
        part = lambda values: F.slice(values, start + F.lit(1), length)
        cells = F.zip_with(
            part(m["rowIndices"]),
            part(m["values"]),
            lambda inner, value: _cell(
                F.when(by_row, outer).otherwise(inner), F.when(by_row, inner).otherwise(outer), F.coalesce(value, F.lit(0.0))
            ),
        )
        return F.when((start >= F.lit(0)) & (length > F.lit(0)), cells).otherwise(F.array().cast(CELLS))

    inside = lambda c: c["class_index"].between(0, m["numRows"] - 1) & c["position"].between(1, n_features)
    stored = F.filter(F.flatten(F.transform(_range(F.size(ptrs) - F.lit(1)), entries)), inside)
    width = n_features.cast("bigint")
    places = F.transform(stored, lambda c: c["class_index"] * width + c["position"] - F.lit(1))
    n = m["numRows"] * width
    everywhere = F.when(n > F.lit(0), F.sequence(F.lit(0).cast("bigint"), n - F.lit(1))).otherwise(F.array().cast("array<bigint>"))
    zero = lambda p: _cell(F.floor(p / width).cast("int"), (p % width).cast("int"), F.lit(0.0))
    return F.concat(stored, F.transform(F.array_except(everywhere, places), zero))


def _cell(r: Column, j: Column, weight: Column) -> Column:
    return F.struct(r.alias("class_index"), (j + F.lit(1)).alias("position"), weight.alias("weight"))


def weight_cells(m: Column, n_features: Column) -> Column:
    """array<struct<class_index, position, weight>> over every class row and feature, in time linear in their number."""
    return F.when(m["type"] == F.lit(DENSE), _dense_cells(m, n_features)).otherwise(_sparse_cells(m, n_features))


def paired_cells(new: str, old: str, n_cells: str) -> Column:
    """The cells of two matrix columns of equal shape by place: array<struct<class_index, position, old_weight, new_weight>>."""

    def pair(n: Column, o: Column) -> Column:
        return F.struct(n["class_index"].alias("class_index"), n["position"].alias("position"), o["weight"].alias("old_weight"), n["weight"].alias("new_weight"))

    def matches(n: Column) -> Column:
        here = lambda o: (o["class_index"] == n["class_index"]) & (o["position"] == n["position"])
        return F.transform(F.filter(old, here), lambda o: pair(n, o))

    # a damaged sparse matrix may name a place twice
    whole = (F.size(new) == F.col(n_cells)) & (F.size(old) == F.col(n_cells))
    return F.when(whole, F.zip_with(F.array_sort(new), F.array_sort(old), pair)).otherwise(F.flatten(F.transform(new, matches)))


def intercept_value(v: Column, r: Column) -> Column:
    """Intercept of class ``r``: dense ``values[r]``; sparse the value at index r, else 0."""
    pos = F.array_position(v["indices"], r)
    sparse = F.coalesce(F.when(pos > F.lit(0), F.element_at(v["values"], pos.cast("int"))), F.lit(0.0))
    return F.when(v["type"] == F.lit(DENSE), F.get(v["values"], r)).otherwise(sparse)


def intercept_cells(v: Column, n_classes: Column) -> Column:
    """array<struct<class_index, intercept>> for classes 0..n_classes-1."""
    return F.transform(
        _range(n_classes), lambda r: F.struct(r.alias("class_index"), intercept_value(v, r).alias("intercept"))
    )


def nonzero_count(values: Column) -> Column:
    """Number of stored values not equal to 0 (NaN counts as non-zero)."""
    return F.coalesce(F.size(F.filter(values, lambda x: ~(x == F.lit(0.0)))), F.lit(0)).cast("int")


def non_decreasing(arr: Column) -> Column:
    """True when every element is >= the one before it (vacuously true for 0 or 1 element)."""
    n = F.size(arr)
    pairs = F.zip_with(
        F.slice(arr, 1, F.greatest(n - F.lit(1), F.lit(0))),
        F.slice(arr, 2, F.greatest(n - F.lit(1), F.lit(0))),
        lambda a, b: b >= a,
    )
    return F.when(n <= F.lit(1), F.lit(True)).otherwise(F.forall(pairs, lambda ok: F.coalesce(ok, F.lit(False))))
