"""Data contract of the lakehouse: bronze record schema and silver columns."""

from __future__ import annotations

from pyspark.sql import types as T

# One tank product of a station record, as delivered by the registry API.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("produto", T.StringType()),
        T.StructField("tancagem", T.DoubleType()),
        T.StructField("unidMedidaTancagem", T.StringType()),
        T.StructField("qtdeBicos", T.IntegerType()),
    ]
)

# The 29 bronze fields, in the order the silver job reads them.
BRONZE_FIELDS = [
    "codigoSIMP", "autorizacao", "dataPublicacao", "razaoSocial", "cnpj",
    "endereco", "complemento", "bairro", "cep", "uf", "municipio",
    "distribuidora", "dataVinculacao", "classe", "produtos", "latitude",
    "longitude", "latitude_ANP4C", "longitude_ANP4C", "validacao",
    "estimativaAcuracia", "srid", "src", "dataObtencao", "origemInformacao",
    "situacaoConstatada", "observacao", "statusSIGAF", "ingestion_timestamp",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.ArrayType(PRODUCT_SCHEMA) if name == "produtos" else T.StringType())
        for name in BRONZE_FIELDS
    ]
)

# Keys a bronze line may carry that the bronze schema does not read but knows.
LINEAGE_FIELDS = ["source_page"]

# Silver columns with their types, in table order.
SILVER_COLUMNS = [
    ("codigo_simp", "string"),
    ("autorizacao_anp", "string"),
    ("data_publicacao", "date"),
    ("razao_social", "string"),
    ("cnpj", "string"),
    ("endereco", "string"),
    ("complemento", "string"),
    ("bairro", "string"),
    ("cep", "string"),
    ("uf", "string"),
    ("municipio", "string"),
    ("distribuidora", "string"),
    ("data_vinculacao", "date"),
    ("classe_posto", "string"),
    ("produto_nome", "string"),
    ("tancagem_volume", "double"),
    ("unidade_medida_tancagem", "string"),
    ("quantidade_bicos", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("latitude_anp4c_original", "string"),
    ("longitude_anp4c_original", "string"),
    ("status_validacao_geo", "string"),
    ("estimativa_acuracia_metros", "int"),
    ("srid", "string"),
    ("sistema_referencia_geo", "string"),
    ("data_obtencao_anp", "date"),
    ("origem_informacao", "string"),
    ("codigo_situacao_constatada", "string"),
    ("observacao", "string"),
    ("status_sigaf", "string"),
    ("ingestion_at", "timestamp"),
    ("processed_at", "timestamp"),
]

SILVER_COLUMN_NAMES = [name for name, _ in SILVER_COLUMNS]

_SPARK_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, type name) pairs, without needing a session."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in columns])


SILVER_SCHEMA = struct_of(SILVER_COLUMNS)

# Deduplication key of silver: one row per station, product and obtained date.
SILVER_KEY = ["cnpj", "produto_nome", "data_obtencao_anp"]

# Order that picks the surviving row of a key: these first, then every other
# column except processed_at in table order; greatest wins, NULL lowest.
SILVER_DEDUP_ORDER = ["ingestion_at", "tancagem_volume", "quantidade_bicos"] + [
    c for c in SILVER_COLUMN_NAMES
    if c not in ("ingestion_at", "tancagem_volume", "quantidade_bicos", "processed_at")
]

# Silver is stored partitioned by state and obtained date.
SILVER_PARTITIONS = ["uf", "data_obtencao_anp"]
