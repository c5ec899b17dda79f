"""Decoding JSON-stat 2.0 cubes into long rows, one payload per row.

A JSON-stat dataset names its dimensions in ``id``, gives their lengths in
``size`` and lists each dimension's categories in ``category.index`` (code ->
position, or an array of codes). ``value`` holds the cells in row-major order
(last dimension fastest), either as a dense array or as a sparse object keyed
by the cell address. Some providers wrap the dataset as ``{"dataset": {...}}``
and move ``id``/``size`` inside ``dimension``.

Everything here is built from Spark SQL expressions (``from_json``, higher-
order functions and ``inline``) evaluated per payload row: decoding runs on
the executors in parallel across payloads, needs no shuffle and no Python
worker. Category positions come from the payload's own index, never from key
order, so shuffled keys decode correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.operators.payloads import pin

_CUBE = "id:array<string>,size:array<bigint>,dimension:map<string,string>,value:string"
ROOT_SCHEMA = f"struct<dataset:string,{_CUBE}>"
CUBE_SCHEMA = f"struct<{_CUBE}>"

# Positions 0..n-1, empty when n <= 0 (``sequence(0, -1)`` would count down).
_SEQ = "CASE WHEN {n} > 0 THEN sequence(0, CAST({n} AS INT) - 1) ELSE CAST(array() AS array<int>) END"


def _codes_by_position(dim_json: str, gapless: bool = True) -> str:
    """SQL for the codes of one dimension ordered by their category index.

    Cells found by address need positions 0..n-1; a plain series, where the
    i-th code belongs to the i-th value, may skip some (``gapless`` false).
    """
    index = f"get_json_object({dim_json}, '$.category.index')"
    as_map = f"from_json({index}, 'map<string,bigint>')"
    as_list = f"from_json({index}, 'array<string>')"
    by_pos = f"array_sort(transform(map_entries({as_map}), e -> struct(e.value AS i, e.key AS k)))"
    valid = (f"transform({by_pos}, x -> x.i) = "
             f"transform({_SEQ.format(n=f'size({as_map})')}, i -> CAST(i AS BIGINT))") if gapless else "true"
    return (f"CASE WHEN {as_map} IS NOT NULL THEN "
            f"CASE WHEN {valid} THEN transform({by_pos}, x -> x.k) END "
            f"ELSE {as_list} END")


def with_cube(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_cube``: the parsed dataset root with ordered category codes per dimension.

    Fields: ``id``, ``size``, ``n`` (dimensions), ``total`` (cells),
    ``strides``, ``codes`` (array of code arrays aligned with ``id``),
    ``dims`` (dimension name -> raw JSON), ``dense`` (array<double>),
    ``sparse`` (map<string,double>) and ``shape_ok``.
    """
    top = F.from_json(F.col(body), ROOT_SCHEMA)
    staged = df.withColumn("_top", top)
    staged = staged.withColumn("_wrapped", F.from_json(F.col("_top.dataset"), CUBE_SCHEMA))
    root = F.when(F.col("_wrapped.dimension").isNotNull(), F.col("_wrapped")).otherwise(
        F.struct(F.col("_top.id").alias("id"), F.col("_top.size").alias("size"),
                 F.col("_top.dimension").alias("dimension"), F.col("_top.value").alias("value")))
    staged = pin(staged.withColumn("_root", root).drop("_top", "_wrapped"), "_root")
    ids = F.expr("coalesce(_root.id, from_json(try_element_at(_root.dimension, 'id'), 'array<string>'))")
    sizes = F.expr("coalesce(_root.size, from_json(try_element_at(_root.dimension, 'size'), 'array<bigint>'))")
    staged = staged.withColumn("_id", ids).withColumn("_size", sizes)
    n = "size(_id)"
    seq = _SEQ.format(n=n)
    value = "ltrim(_root.value)"
    cube = F.expr(f"""named_struct(
        'id', _id,
        'size', _size,
        'n', {n},
        'total', aggregate(_size, CAST(1 AS BIGINT), (a, x) -> try_multiply(a, x)),
        'strides', transform({seq}, k -> aggregate(slice(_size, k + 2, {n}), CAST(1 AS BIGINT), (a, x) -> try_multiply(a, x))),
        'codes', transform(_id, d -> {_codes_by_position("try_element_at(_root.dimension, d)")}),
        'dims', _root.dimension,
        'dense', CASE WHEN startswith({value}, '[') THEN from_json(_root.value, 'array<double>') END,
        'sparse', CASE WHEN startswith({value}, '{{') THEN from_json(_root.value, 'map<string,double>') END
    )""")
    staged = pin(staged.withColumn("_cube", cube).drop("_root", "_id", "_size"), "_cube")
    shape_ok = F.expr("""
        _cube.id IS NOT NULL AND _cube.size IS NOT NULL AND _cube.dims IS NOT NULL
        AND _cube.n > 0 AND size(_cube.size) = _cube.n AND _cube.total IS NOT NULL
        AND forall(_cube.id, d -> d IS NOT NULL) AND size(array_distinct(_cube.id)) = _cube.n
        AND forall(_cube.size, s -> s IS NOT NULL AND s >= 0)
        AND forall(zip_with(_cube.codes, _cube.size, (c, s) -> c IS NOT NULL AND size(c) = s), x -> x)
        AND (_cube.dense IS NOT NULL OR _cube.sparse IS NOT NULL)""")
    return staged.withColumn("_cube", F.struct(F.col("_cube.*"), F.coalesce(shape_ok, F.lit(False)).alias("shape_ok")))


def cube_cells(df: DataFrame, keep: list[str], only: dict[str, Column] | None = None) -> DataFrame:
    """Explode usable cubes into one row per non-null cell inside the cube.

    Output: ``keep`` columns, ``coords`` (dimension -> code), ``pos``
    (dimension positions aligned with the cube's ``id``) and ``value``.
    Absent, NULL and out-of-range cells give no row.

    ``only`` maps a dimension name to an ``array<string>`` column of allowed
    codes (literal or per row). Each is turned into the allowed positions of
    that dimension once per payload, and cells at other positions are
    dropped by stride arithmetic before any cell row or code map is built,
    so a cube sliced to a few members costs work in proportion to the slice.
    A cube without the dimension yields no cells.
    """
    cells = F.expr("""
        CASE WHEN _cube.dense IS NOT NULL
             THEN transform(_cube.dense, (v, i) -> named_struct('addr', CAST(i AS BIGINT), 'value', v))
             ELSE transform(map_entries(_cube.sparse),
                            e -> named_struct('addr', try_cast(e.key AS BIGINT), 'value', e.value))
        END""")
    seq = _SEQ.format(n="_cube.n")
    masks, tests = [], ""
    for i, (dim, allowed) in enumerate((only or {}).items()):
        df = df.withColumn(f"_allowed{i}", allowed)
        k = f"(array_position(_cube.id, '{dim}') - 1)"
        codes = f"get(_cube.codes, CAST({k} AS INT))"
        positions = (f"filter(transform({_SEQ.format(n=f'size({codes})')}, j -> CAST(j AS BIGINT)), "
                     f"j -> array_contains(_allowed{i}, get({codes}, CAST(j AS INT))))")
        df = df.withColumn(f"_only{i}", F.expr(
            f"named_struct('k', CAST({k} AS INT), 'pos', "
            f"CASE WHEN {k} >= 0 THEN {positions} ELSE CAST(array() AS array<bigint>) END)"))
        masks.append(f"_only{i}")
        tests += (f" AND array_contains(_only{i}.pos, (c.addr div get(_cube.strides, _only{i}.k))"
                  f" % get(_cube.size, _only{i}.k))")
    if masks:
        df = pin(df, *masks)
    located = F.expr(f"""
        transform(
            filter(_cells, c -> c.value IS NOT NULL AND c.addr IS NOT NULL AND c.addr >= 0
                                AND c.addr < _cube.total{tests}),
            c -> named_struct(
                'value', c.value,
                'pos', transform({seq}, k -> (c.addr div _cube.strides[k]) % _cube.size[k])))""")
    with_pos = pin(df.filter(F.col("_cube.shape_ok"))
                   .withColumn("_cells", cells)
                   .withColumn("_cells", located), "_cells")
    coded = F.expr(f"""
        transform(_cells, c -> named_struct(
            'value', c.value,
            'pos', c.pos,
            'coords', map_from_arrays(_cube.id,
                                      transform({seq}, k -> get(_cube.codes[k], CAST(c.pos[k] AS INT))))))""")
    return (with_pos.select(*keep, F.inline(coded)).select(*keep, "coords", "pos", "value"))


def dimension_codes(dimension: str) -> Column:
    """Codes of one named dimension ordered by category index, gaps allowed (from ``_cube.dims``)."""
    return F.expr(_codes_by_position(f"try_element_at(_cube.dims, '{dimension}')", gapless=False))


def series_pairs(df: DataFrame, keep: list[str], time_dimension: str) -> DataFrame:
    """Pair the i-th code of ``time_dimension`` with the i-th dense value.

    Stops at the shorter list (surplus values are ignored, a short value array
    gives fewer rows); NULL values give no row.
    """
    codes = dimension_codes(time_dimension)
    staged = pin(df.withColumn("_codes", codes), "_codes").withColumn(
        "_m", F.least(F.size("_codes"), F.size("_cube.dense")))
    pairs = F.expr(f"""
        transform({_SEQ.format(n="_m")},
                  i -> named_struct('code', _codes[i], 'value', _cube.dense[i]))""")
    return (staged.select(*keep, F.inline(pairs))
            .filter(F.col("value").isNotNull()))
