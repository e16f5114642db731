"""Declared schemas and the fixed vocabulary of the squad data."""

from __future__ import annotations

from pyspark.sql import types as T

# Player record as delivered: nine data fields plus delivery bookkeeping.
PLAYER_FIELDS = [
    "nombre",
    "posicion",
    "edad",
    "altura",
    "pie",
    "fichado",
    "equipo_anterior",
    "valor_mercado",
    "equipo",
]

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("posicion", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("altura", T.DecimalType(3, 2)),
        T.StructField("pie", T.StringType()),
        T.StructField("fichado", T.DateType()),
        T.StructField("equipo_anterior", T.StringType()),
        T.StructField("valor_mercado", T.DecimalType(15, 2)),
        T.StructField("equipo", T.StringType()),
        T.StructField("lote", T.LongType()),
        T.StructField("recibido", T.TimestampType()),
    ]
)

NUMBER_SCHEMA = T.StructType(
    [
        T.StructField("jugador", T.StringType()),
        T.StructField("dorsal", T.IntegerType()),
    ]
)

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("posicion", T.StringType()),
        T.StructField("preferidos", T.ArrayType(T.IntegerType())),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archivo", T.StringType()),
        T.StructField("linea", T.LongType()),
        T.StructField("texto", T.StringType()),
        T.StructField("modificado", T.TimestampType()),
    ]
)

# Accepted preferred-foot values, exact spelling.
FEET = ["derecho", "izquierdo", "ambidiestro"]

# Shirt numbers: 1..12 are the preferred numbers handed out by position,
# 13..99 the fallback range once a position's preferred numbers are taken.
MIN_NUMBER = 1
MAX_NUMBER = 99
FALLBACK_FIRST = 13
PREFERRED_LAST = FALLBACK_FIRST - 1
FALLBACK_COUNT = MAX_NUMBER - FALLBACK_FIRST + 1

# Default report cutoff: signings on or after this day are reported.
DEFAULT_CUTOFF = "2022-07-22"

# Header line of a delivery CSV file.
CSV_HEADER = ";".join(PLAYER_FIELDS)
