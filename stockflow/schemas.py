"""Column layouts of the ledgers and the export workbooks.

Stored column names stay Spanish because they are the names shared
with the exports; code names are English.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Issues ledger (salidas): key, then text columns in stored order.
ISSUES_COLUMNS = [
    "id", "sistema", "codigo_salida", "fecha_salida", "codigo_solicitud",
    "fecha_solicitud", "tipo", "partida", "proveedor", "ci", "nombre",
    "gerencia", "departamento", "cargo", "aclaracion", "ubicacion", "codigo",
    "codigo_anterior", "id_proveedor", "item", "unidad", "grupo", "subgrupo",
    "cantidad", "punitario", "total", "linea",
]

# Receipts ledger (ingresos): key, then text columns in stored order.
RECEIPTS_COLUMNS = [
    "id", "sistema", "tipo", "fecha_ingreso", "codigo_ingreso", "estado",
    "motivo", "gerencia", "departamento", "ubicacion", "gasto", "partida",
    "proveedor", "codigo", "codigo_anterior", "item", "unidad", "grupo",
    "subgrupo", "cantidad", "punitario", "total", "impuesto", "calculado",
]

# Header texts of the issues export, in sheet order, each paired with the
# ledger column it fills; the row number column "Nº" is dropped at import.
ISSUES_HEADERS = [
    ("Nº", None),
    ("Sistema", "sistema"),
    ("Código Salida", "codigo_salida"),
    ("Fecha Salida", "fecha_salida"),
    ("Código Solicitud", "codigo_solicitud"),
    ("Fecha Solicitud", "fecha_solicitud"),
    ("Tipo de Gasto", "tipo"),
    ("Partida Presupuestaria", "partida"),
    ("Proveedor", "proveedor"),
    ("Carnet Identidad", "ci"),
    ("Nombres y Apellidos", "nombre"),
    ("Gerencia", "gerencia"),
    ("Departamento", "departamento"),
    ("Cargo", "cargo"),
    ("Aclaración", "aclaracion"),
    ("Ubicación", "ubicacion"),
    ("Código Item", "codigo"),
    ("Código Anterior Item", "codigo_anterior"),
    ("Código Proveedor Item", "id_proveedor"),
    ("Item", "item"),
    ("Unidad Medida", "unidad"),
    ("Grupo", "grupo"),
    ("Subgrupo", "subgrupo"),
    ("Cantidad", "cantidad"),
    ("Precio Unitario IVA", "punitario"),
    ("Importe Calculado (Histórico)IVA", "total"),
]

# Header texts of the receipts export, in sheet order, with their columns.
RECEIPTS_HEADERS = [
    ("Nº", None),
    ("Sistema", "sistema"),
    ("Tipo Ingreso", "tipo"),
    ("Fecha Ingreso", "fecha_ingreso"),
    ("Código Ingreso", "codigo_ingreso"),
    ("Estado", "estado"),
    ("Motivo de Ingreso", "motivo"),
    ("Gerencia Solicitante", "gerencia"),
    ("Departamento Solicitante", "departamento"),
    ("Ubicación", "ubicacion"),
    ("Tipo de Gasto", "gasto"),
    ("Partida Presupuestaria", "partida"),
    ("Proveedor", "proveedor"),
    ("Código Item", "codigo"),
    ("Código Anterior Item", "codigo_anterior"),
    ("Item", "item"),
    ("Unidad Medida", "unidad"),
    ("Grupo", "grupo"),
    ("Subgrupo", "subgrupo"),
    ("Cantidad", "cantidad"),
    ("Precio Unitario 100%", "punitario"),
    ("Importe (Histórico) 100%", "total"),
    ("CF-IVA", "impuesto"),
    ("Importe Calculado", "calculado"),
]

# Budget catalogue workbook headers (header on row 1) and their columns.
CATALOG_HEADERS = [
    ("id", "id"),
    ("Código", "codigo"),
    ("Clasificación", "clasificacion"),
    ("Descripción", "descripcion"),
    ("Objeto", "objeto"),
    ("Observación", "observacion"),
]

# Planning workbooks (header on row 1).
SUPPLY_PARAMETER_HEADERS = [
    ("Código Item", "codigo"),
    ("Lead Time (días)", "lead_time_dias"),
    ("Factor Riesgo", "factor_riesgo"),
]
OVERHAUL_PLAN_HEADERS = [
    ("Código Item", "codigo"),
    ("Año", "anio"),
]

# Raw workbook rows as they land: one row per sheet row of the first sheet.
SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

MONEY = "decimal(18,4)"


@dataclass(frozen=True)
class LedgerKind:
    """Everything that differs between the receipts and the issues ledger."""

    name: str
    columns: tuple[str, ...]
    headers: tuple[tuple[str, str | None], ...]
    document_column: str
    date_column: str
    date_columns: tuple[str, ...]
    money_columns: tuple[str, ...]
    landing_prefix: str
    # Columns the ledger has but the export does not fill.
    unfilled: tuple[str, ...] = ()

    @property
    def text_columns(self) -> list[str]:
        return [c for c in self.columns if c != "id"]

    def text_schema(self) -> T.StructType:
        fields = [T.StructField("id", T.LongType(), False)]
        fields += [T.StructField(c, T.StringType()) for c in self.text_columns]
        return T.StructType(fields)


ISSUES = LedgerKind(
    name="salidas",
    columns=tuple(ISSUES_COLUMNS),
    headers=tuple(ISSUES_HEADERS),
    document_column="codigo_salida",
    date_column="fecha_salida",
    date_columns=("fecha_salida", "fecha_solicitud"),
    money_columns=("punitario", "total"),
    landing_prefix="landing/salidas/",
    unfilled=("linea",),
)

RECEIPTS = LedgerKind(
    name="ingresos",
    columns=tuple(RECEIPTS_COLUMNS),
    headers=tuple(RECEIPTS_HEADERS),
    document_column="codigo_ingreso",
    date_column="fecha_ingreso",
    date_columns=("fecha_ingreso",),
    money_columns=("punitario", "total", "impuesto", "calculado"),
    landing_prefix="landing/ingresos/",
)

LEDGERS = {ISSUES.name: ISSUES, RECEIPTS.name: RECEIPTS}
