"""Readers for the desk's Parquet tables, with explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Quote form: every typed-in number stays text until it is parsed.
    "quote_requests": _schema(
        ("request_id", L), ("received_at", TS), ("client_name", S), ("start_date", DT),
        ("intervalo_km", S), ("costo_ciclo", S), ("usd_mensual_pct", S), ("uf_mensual_pct", S),
        ("peso_usd_pct", D), ("uso_mensual_km", S), ("meses_contrato", S), ("var_ejes", S),
        ("var_zona", S), ("var_operacion", S),
    ),
    "pricing_factors": _schema(
        ("factor_id", L), ("version", I), ("dimension", S), ("level", S), ("factor", D), ("valid_from", DT),
    ),
    "customer_purchases": _schema(
        ("id_cliente", S), ("tipo_cliente", S), ("zona", S), ("n_compras", S), ("monto_total", S),
        ("fecha_ultima_compra", S),
    ),
    "customer_revenue": _schema(
        ("customer_id", S), ("key_id", S), ("revenue_total_vehiculos", D), ("revenue_taller_total", D),
    ),
    "procurement_awards": _schema(
        ("award_id", L), ("proveedor_rut", S), ("monto_adjudicado", D), ("num_participantes", I),
        ("proceso_dias", I), ("tamano_proveedor", S), ("modalidad", S), ("awarded_on", DT),
    ),
    "firm_financials": _schema(
        ("firm_id", L), ("fiscal_year", I), ("sector", S), ("liquidez", D), ("endeudamiento", D),
        ("roe", D), ("beta", D), ("volatilidad_ventas", D),
    ),
    "factor_returns": _schema(("period", DT), ("mkt", D), ("smb", D), ("hml", D), ("rf", D)),
    "asset_returns": _schema(("asset_id", S), ("period", DT), ("ri", D)),
    "price_bars": _schema(
        ("symbol", S), ("bar_date", DT), ("close", D), ("volume", L), ("ingested_at", TS),
    ),
    "reward_log": _schema(
        ("event_id", L), ("experiment", S), ("arm", I), ("epsilon", D), ("reward", D),
        ("occurred_at", TS), ("received_at", TS),
    ),
    "report_pages": _schema(("doc_id", S), ("page", I), ("text", S)),
    "rag_questions": _schema(("question_id", L), ("question", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the desk's tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
