"""Explicit schemas (Spark DDL) of the stored tables and of the raw input feeds.

Tables are always read with these schemas (never inferred), so a file with a
drifted type fails at read time instead of changing a result silently.
"""

from __future__ import annotations

PRODUCTOS = (
    "id_producto string, nombre string, descripcion string, precio_sugerido decimal(10,2)"
)

EMPLEADOS = (
    "id_empleado string, nombre string, puesto string, activo boolean"
)

_CLIENT_FIELDS = (
    "nombre string, categoria string, telefono string, correo string, rfc string, "
    "calle string, numero_exterior string, numero_interior string, colonia string, "
    "codigo_postal string, municipio string, estado string, notas string"
)

CLIENTES = ("id_cliente string, " + _CLIENT_FIELDS)

COTIZACIONES = (
    "id_cotizacion bigint, fecha date, valido_hasta date, cliente_id string, "
    "atendido_por string, notas string, fecha_hora_creacion timestamp_ntz, "
    "creado_por string, tipo string, estatus string, fecha_entrega date"
)

DETALLE_COTIZACION = (
    "id_detalle bigint, id_cotizacion bigint, id_producto string, descripcion string, "
    "cantidad int, precio_unitario decimal(10,2), total decimal(12,2), aplica_iva boolean"
)

PRODUCCION_LOTES = (
    "id_lote string, turno string, bolsas_1kg int, bolsas_3kg int, bolsas_5kg int, "
    "bolsas_15kg int, total_kg int, observaciones string, fecha_hora_registro timestamp, "
    "tiempo_congelacion_s int, tiempo_defrost_s int"
)

MERMAS_REGISTROS = (
    "id_merma bigint, tamano_kg int, cantidad_bolsas int, kg_merma decimal(12,2), "
    "comentarios string, fecha_hora timestamp_ntz"
)

FORMULARIOS_LOTE = (
    "form_id bigint, enviado timestamp, recibido timestamp, bolsas_1kg string, "
    "bolsas_3kg string, bolsas_5kg string, bolsas_15kg string, observaciones string, "
    "tiempo_congelacion_s string, tiempo_defrost_s string"
)

SOLICITUDES_MERMA = (
    "request_id bigint, tamano_kg int, cantidad_bolsas int, comentarios string, "
    "solicitado timestamp, recibido timestamp"
)

SOLICITUDES_COTIZACION = (
    "request_id bigint, cliente_id string, matricula string, fecha date, "
    "lineas array<struct<id_producto:string,cantidad:string,precio_unitario:string>>, "
    "recibido timestamp"
)

CAMBIOS_COTIZACION = (
    "change_id bigint, id_cotizacion bigint, accion string, tipo string, estatus string, "
    "fecha_entrega string, cambiado timestamp, recibido timestamp"
)

ALTAS_CLIENTE = (
    "alta_id bigint, recibido timestamp, " + _CLIENT_FIELDS
)

VEHICULOS = (
    "id_vehiculo bigint, capacidad_kg int, municipio string"
)

TABLE_SCHEMAS: dict[str, str] = {
    "productos": PRODUCTOS,
    "empleados": EMPLEADOS,
    "clientes": CLIENTES,
    "cotizaciones": COTIZACIONES,
    "detalle_cotizacion": DETALLE_COTIZACION,
    "produccion_lotes": PRODUCCION_LOTES,
    "mermas_registros": MERMAS_REGISTROS,
    "formularios_lote": FORMULARIOS_LOTE,
    "solicitudes_merma": SOLICITUDES_MERMA,
    "solicitudes_cotizacion": SOLICITUDES_COTIZACION,
    "cambios_cotizacion": CAMBIOS_COTIZACION,
    "altas_cliente": ALTAS_CLIENTE,
    "vehiculos": VEHICULOS,
}
