"""Column builders over parsed JSON documents held as ``VariantType``.

A variant keeps the distinctions the mapping rules need: a key that is absent reads
as SQL NULL, a key holding JSON ``null`` reads as a variant null, and numbers keep
their JSON kind (``BIGINT`` for integers, ``DECIMAL``/``DOUBLE`` otherwise).
All functions return Column expressions and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _key_path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def child(v: Column, key: str) -> Column:
    """Value under ``key`` of an object; SQL NULL if ``v`` is not an object or lacks it."""
    return F.try_variant_get(v, _key_path(key), "variant")


def element(v: Column, index: int) -> Column:
    """Element ``index`` of a list; SQL NULL if ``v`` is not a list or too short."""
    return F.try_variant_get(v, f"$[{index}]", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN or VOID (JSON null). NULL when ``v`` is SQL NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    # Only an object converts to a struct. Its type name would list every field below it.
    return F.try_variant_get(v, "$", "struct<any: boolean>").isNotNull()


def is_array(v: Column) -> Column:
    return kind(v).startswith("ARRAY")


def is_string(v: Column) -> Column:
    return kind(v) == F.lit("STRING")


def is_json_null(v: Column) -> Column:
    """True for JSON null, false for any other value, NULL for a missing value."""
    return F.is_variant_null(v)


def is_missing(v: Column) -> Column:
    """True when the value is absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """The string held by a JSON string (as given); NULL for any other kind."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A value as text: strings as given, other values as their JSON text, NULL for
    missing or JSON null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_string(v), F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def as_array(v: Column) -> Column:
    """A JSON list as ``array<variant>``; NULL for any other kind."""
    return F.try_variant_get(v, "$", "array<variant>")


def first_element_step(cur: Column, seg: str) -> Column:
    """One segment of the first-element rule: a list is replaced by its first
    element, then the key is taken from the object."""
    return F.coalesce(child(cur, seg), F.try_variant_get(cur, "$[0]" + _key_path(seg)[1:], "variant"))


def root_fallback_step(cur: Column, seg: str, root: Column, at_root: bool) -> Column:
    """One segment of the root-fallback rule: on an object take the key, or, when the
    key is absent (not merely null), the same key of the root; on a list a digit
    segment indexes it; anything else gives NULL."""
    options = [child(cur, seg)]
    if not at_root:
        options.append(F.when(is_object(cur), child(root, seg)))
    if seg.isdigit():
        options.append(element(cur, int(seg)))
    return F.coalesce(*options) if len(options) > 1 else options[0]


FIRST_ELEMENT = "first_element"
ROOT_FALLBACK = "root_fallback"


def resolve_paths(df: DataFrame, requests: list[tuple[str, str, str, str | None]], root: str = "doc") -> DataFrame:
    """Adds one variant column per request ``(out, path, rule, context)``.

    ``rule`` is FIRST_ELEMENT (lists met mid-path give their first element; used for
    gate keys) or ROOT_FALLBACK (element-relative with fallback to the root for
    absent keys; digits index lists; ``$.`` anchors at the root; used for columns).
    ``context`` is the column holding the element (None: the root).

    Segments are resolved in one projection per path depth, so each step reads a
    column instead of re-embedding the previous step's expression. Paths that begin alike
    share the columns of their common steps.
    """
    cur: dict[str, str] = {}
    at_root: dict[str, bool] = {}
    segs: dict[str, list[str]] = {}
    rules: dict[str, str] = {}
    for out, path, rule, context in requests:
        ctx, is_root = (context, False) if context else (root, True)
        if rule == ROOT_FALLBACK and path.startswith("$."):
            path, ctx, is_root = path[2:], root, True
        cur[out], at_root[out], segs[out], rules[out] = ctx, is_root, path.split("."), rule
    depth = max((len(v) for v in segs.values()), default=0)
    temps = []
    shared: dict[tuple, str] = {}
    for level in range(depth):
        step = {}
        for out, parts in segs.items():
            if level >= len(parts):
                continue
            key = (cur[out], parts[level], rules[out], at_root[out])
            at_root[out] = False
            if key in shared:
                cur[out] = shared[key]
                continue
            c = F.col(cur[out])
            if rules[out] == FIRST_ELEMENT:
                e = first_element_step(c, parts[level])
            else:
                e = root_fallback_step(c, parts[level], F.col(root), key[-1])
            name = f"__{out}__{level}"
            step[name] = e
            temps.append(name)
            cur[out] = shared[key] = name
        df = df.withColumns(step) if step else df
    df = df.withColumns({out: F.col(cur[out]) for out in segs})
    return df.drop(*temps)


def elements(v: Column) -> Column:
    """Elements a repeated table reads from ``v``: a list gives its elements, a lone
    object counts as one element, anything else (missing, null, scalar) gives none."""
    return (
        F.when(is_object(v), F.array(v))
        .otherwise(F.coalesce(as_array(v), F.array().cast("array<variant>")))
    )


def is_truthy(v: Column, k: Column | None = None) -> Column:
    """Truth test for gate keys: not missing, not JSON null, not ``""``, not a zero
    number, not ``false``, not an empty list or object."""
    k = kind(v) if k is None else k
    numeric = k.startswith("DECIMAL") | k.isin("BIGINT", "DOUBLE", "FLOAT", "INT")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(k == "STRING", F.try_variant_get(v, "$", "string") != F.lit(""))
        .when(numeric, F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(k.startswith("ARRAY") | k.startswith("OBJECT"), ~F.to_json(v).isin("[]", "{}"))
        .otherwise(F.lit(True))
    )
