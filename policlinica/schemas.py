"""Declared schemas of the clinic's operational tables, intake feeds and star schema.

Every table is read with an explicit schema, never inferred. Identifiers and
money are ``bigint`` so that sums cannot overflow; day keys are ``int``
``yyyyMMdd`` values that the operational database never checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D = LongType(), IntegerType(), StringType(), DateType()

# Operational tables as exported from the clinic's database.
PERSONA = _struct(("id_persona", L), ("nombre", S), ("apellido", S), ("fecha_nacimiento", I), ("telefono", S))
DOCTORES = _struct(("id_doctor", L), ("especialidad", S), ("id_persona", L))
PACIENTE = _struct(("id_paciente", L), ("rut", S), ("direccion", S), ("id_cita", L), ("id_persona", L))
FICHA_CONSULTA = _struct(
    ("id_ficha_consulta", L), ("nombre", S), ("apellido", S), ("medicamento", S),
    ("fecha_nacimiento", I), ("telefono", I), ("id_paciente", L),
)
CITA = _struct(
    ("id_cita", L), ("fecha", I), ("motivo", S), ("estado", S), ("id_doctor", L), ("id_ficha_consulta", L),
)
FACTURAS = _struct(
    ("id_factura", L), ("monto", L), ("fecha_emision", I), ("estado", S), ("doctores_id_doctor", L),
)
TRATAMIENTOS = _struct(
    ("id_tratamientos", L), ("descripcion", S), ("medicamentos_recetados", S), ("doctores_id_doctor", L),
)
TRATAMIENTO_MEDICAMENTO = _struct(
    ("id", L), ("dosis_indica", S), ("frecuencia", S), ("tratamientos_id_tratamientos", L),
)
MEDICAMENTOS = _struct(
    ("id_medicamento", L), ("nombre_medicamento", S), ("fecha_caducidad", I), ("fecha_elaboracion", I),
    ("ficha_consulta_id_ficha_consulta", L), ("tratamiento_medicamento_id", L),
)

# Intake feeds: typed entries, all raw strings, in arrival order by seq.
LOTE_PACIENTES = _struct(
    ("seq", L), ("recibido", TimestampType()), ("rut", S), ("nombre", S), ("apellido", S),
    ("fecha_nacimiento", S), ("telefono", S), ("direccion", S),
)
LOTE_CITAS = _struct(
    ("seq", L), ("recibido", TimestampType()), ("id_cita", S), ("id_paciente", S), ("id_doctor", S),
    ("fecha", S), ("estado", S), ("motivo", S),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "persona": PERSONA,
    "doctores": DOCTORES,
    "paciente": PACIENTE,
    "ficha_consulta": FICHA_CONSULTA,
    "cita": CITA,
    "facturas": FACTURAS,
    "tratamientos": TRATAMIENTOS,
    "tratamiento_medicamento": TRATAMIENTO_MEDICAMENTO,
    "medicamentos": MEDICAMENTOS,
}
FEED_SCHEMAS: dict[str, StructType] = {"lote_pacientes": LOTE_PACIENTES, "lote_citas": LOTE_CITAS}
# Scheduling tables kept outside the operational database.
SCHEDULE_SCHEMAS: dict[str, StructType] = {
    "horario_doctores": _struct(("id_horario", L), ("id_doctor", L), ("dia_semana", I), ("cupo", I)),
    "agenda_citas": _struct(("id_cita", L), ("fecha_reserva", I), ("duracion_min", I)),
    "cambios_citas": _struct(("seq", L), ("recibido", TimestampType()), *((f.name, f.dataType) for f in CITA.fields)),
}

ALL_SCHEMAS: dict[str, StructType] = {**SOURCE_SCHEMAS, **FEED_SCHEMAS, **SCHEDULE_SCHEMAS}

# persona as stored after conforming: the birth number becomes a date.
PERSONA_CONFORMED = _struct(("id_persona", L), ("nombre", S), ("apellido", S), ("fecha_nacimiento", D), ("telefono", S))

# Star schema.
DIM_TIEMPO = _struct(
    ("fecha_id", I), ("fecha", D), ("anio", I), ("mes", I), ("dia", I), ("trimestre", I), ("nombre_mes", S),
)
DIM_PACIENTE = _struct(
    ("paciente_id", L), ("rut", S), ("nombre", S), ("apellido", S), ("direccion", S),
    ("fecha_nacimiento", D), ("telefono", S),
)
DIM_DOCTOR = _struct(("doctor_id", L), ("nombre", S), ("apellido", S), ("especialidad", S))
DIM_TRATAMIENTO = _struct(("tratamiento_id", L), ("descripcion", S), ("medicamentos_recetados", S))
HECHOS_CITAS = _struct(
    ("cita_id", L), ("paciente_id", L), ("doctor_id", L), ("ficha_id", L), ("fecha_id", I),
    ("tratamiento_id", L), ("costo", L), ("estado", S), ("motivo", S), ("duracion_min", I),
)
FACT_COLUMNS = [f.name for f in HECHOS_CITAS.fields]
FACT_STATUSES = ("agendada", "completada", "cancelada", "no_asistio")

PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}


@dataclass(frozen=True)
class Reference:
    """A reference column of a child table pointing at a parent table's key."""

    table: str
    column: str
    parent: str
    parent_key: str
    declared: bool = True


# The references declared in the operational schema, plus the one the loads
# use without declaring it (a consultation record's patient).
REFERENCES: tuple[Reference, ...] = (
    Reference("doctores", "id_persona", "persona", "id_persona"),
    Reference("paciente", "id_cita", "cita", "id_cita"),
    Reference("paciente", "id_persona", "persona", "id_persona"),
    Reference("cita", "id_doctor", "doctores", "id_doctor"),
    Reference("cita", "id_ficha_consulta", "ficha_consulta", "id_ficha_consulta"),
    Reference("facturas", "doctores_id_doctor", "doctores", "id_doctor"),
    Reference("tratamientos", "doctores_id_doctor", "doctores", "id_doctor"),
    Reference("tratamiento_medicamento", "tratamientos_id_tratamientos", "tratamientos", "id_tratamientos"),
    Reference("medicamentos", "ficha_consulta_id_ficha_consulta", "ficha_consulta", "id_ficha_consulta"),
    Reference("medicamentos", "tratamiento_medicamento_id", "tratamiento_medicamento", "id"),
    Reference("ficha_consulta", "id_paciente", "paciente", "id_paciente", declared=False),
)

# Declared maximum lengths (VARCHAR sizes) of the operational string columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "persona": {"nombre": 50, "apellido": 50, "telefono": 20},
    "doctores": {"especialidad": 90},
    "paciente": {"rut": 12, "direccion": 100},
    "ficha_consulta": {"nombre": 20, "apellido": 30, "medicamento": 100},
    "cita": {"motivo": 250, "estado": 100},
    "facturas": {"estado": 200},
    "tratamientos": {"descripcion": 250, "medicamentos_recetados": 80},
    "tratamiento_medicamento": {"dosis_indica": 70, "frecuencia": 80},
    "medicamentos": {"nombre_medicamento": 70},
}
