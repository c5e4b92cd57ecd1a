"""Cleaning operators on small invented tables."""

from __future__ import annotations

from stockflow.operators import cleaning as K
from stockflow.schemas import RECEIPTS_HEADERS


def test_keyless_rows_and_headers(spark):
    # Invented export rows with an unknown column and a header with a trailing space.
    df = spark.createDataFrame(
        [("1", "ING-1", "3", "x"), ("2", None, "4", "y")],
        "`Nº` string, `Código Ingreso` string, `Cantidad ` string, `Extra` string")
    kept = K.drop_keyless_rows(df, "Código Ingreso")
    assert kept.count() == 1
    assert K.drop_keyless_rows(df, "missing").count() == 2
    mapped = K.map_headers(kept, RECEIPTS_HEADERS)
    row = mapped.first()
    assert mapped.columns[0] == "sistema" and "id" not in mapped.columns
    assert row.codigo_ingreso == "ING-1" and row.cantidad is None


def test_stringify_tokens_blanks_and_incomplete(spark):
    df = spark.createDataFrame([(1, 2.5, None, "nan"), (2, None, "A", "x")],
                               "id long, q double, grupo string, ubicacion string")
    text = K.stringify_columns(df, ["q"])
    assert dict(text.dtypes)["q"] == "string" and dict(text.dtypes)["id"] == "bigint"
    nulled = K.null_text_tokens(df)
    assert [r.ubicacion for r in nulled.orderBy("id").collect()] == [None, "x"]
    filled = K.fill_blank_dimensions(nulled)
    assert [(r.grupo, r.ubicacion) for r in filled.orderBy("id").collect()] == [("", ""), ("A", "x")]
    assert K.drop_incomplete(df, ["id", "q"], ["q"]).count() == 1
