"""Plain-Python models of the jobs, one row at a time, to test the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

FEET = ("derecho", "izquierdo", "ambidiestro")


def split_line(line: str):
    """Fields of a delivery line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ";":
                return None
            i = j + 1
        else:
            j = line.find(";", i)
            end = n if j < 0 else j
            value = line[i:end]
            fields.append(value if value != "" else None)
            if j < 0:
                return fields
            i = j + 1


def parse_int(text):
    if text is None:
        return None, False
    m = re.fullmatch(r" *([+-]?[0-9]+) *", text)
    if not m:
        return None, True
    v = int(m.group(1))
    return (v, False) if -(2**31) <= v < 2**31 else (None, True)


def parse_decimal(text, precision):
    if text is None:
        return None, False
    if not re.fullmatch(r" *[+-]?[0-9]*(\.[0-9]*)? *", text) or not re.search("[0-9]", text):
        return None, True
    v = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** (precision - 2):
        return None, True
    return v, False


def parse_date(text):
    if text is None:
        return None, False
    try:
        m = re.fullmatch(r" *([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4}|[0-9]{2}) *", text)
        if m:
            y = int(m.group(4))
            if len(m.group(4)) == 2:
                y += 2000 if y < 70 else 1900
            return dt.date(y, int(m.group(3)), int(m.group(1))), False
        m = re.fullmatch(r" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *", text)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), False
    except ValueError:
        return None, True
    return None, True


def data_lines(lines):
    """(archivo, linea, text) of data lines from rows (archivo, linea, texto)."""
    for archivo, linea, texto in lines:
        if linea == 1:
            continue
        text = texto[:-1] if texto.endswith("\r") else texto
        if text == "":
            continue
        yield archivo, linea, text


def record_broken(rec: dict, positions: set) -> list[str]:
    out = []
    if rec["nombre"] is None:
        out.append("nombre_nulo")
    if rec["posicion"] is None or rec["posicion"] not in positions:
        out.append("posicion_invalida")
    if rec["edad"] is None or not (1 <= rec["edad"] <= 99):
        out.append("edad_invalida")
    if rec["altura"] is not None and not (0 < rec["altura"] < 3):
        out.append("altura_invalida")
    if rec["pie"] is not None and rec["pie"] not in FEET:
        out.append("pie_invalido")
    if rec["valor_mercado"] is not None and rec["valor_mercado"] < 0:
        out.append("valor_invalido")
    return out


def take_number(prefs, held: set):
    d = next((x for x in prefs if x not in held), None)
    if d is None:
        d = next((x for x in range(13, 100) if x not in held), None)
    return d


def register(units, prefs_of, positions):
    """Sequential all-or-nothing registration.

    ``units``: ordered list of (unit, rows); each row is a dict with the
    record fields and ``key``, or only ``key`` and ``motivos`` when it can't be
    read.  Returns {key: number} of accepted rows and the sorted
    (unit, key, reason) of rejected ones.
    """
    names, held, out, reasons = set(), {}, {}, []
    for unit, rows in units:
        found, seen, trial, nums = [], set(), {k: set(v) for k, v in held.items()}, {}
        for r in rows:
            why = list(r.get("motivos", []))
            if "nombre" in r:
                why += record_broken(r, positions)
                if r["nombre"] is not None:
                    why += ["nombre_repetido"] * (r["nombre"] in seen) + ["nombre_en_plantilla"] * (r["nombre"] in names)
                    seen.add(r["nombre"])
                prefs = prefs_of(r["posicion"])
                if r["equipo"] is None:
                    nums[r["key"]] = prefs[0] if prefs else 13
                else:
                    h = trial.setdefault(r["equipo"], set())
                    nums[r["key"]] = take_number(prefs, h)
                    if nums[r["key"]] is None:
                        why.append("sin_dorsal")
                    else:
                        h.add(nums[r["key"]])
            found += [(unit, r["key"], reason) for reason in why]
        if found:
            reasons += found
        else:
            names |= seen
            held = trial
            out.update(nums)
    return out, sorted(reasons)


def settle_numbers(proposals, players):
    """Chosen numbers one at a time: sorted (jugador, dorsal, reason or None), and {seq: number} stored.

    ``players``: {nombre: (seq, equipo)}; ``proposals``: (jugador, dorsal) rows.
    """
    def turn(p):
        seq = players[p[0]][0] if p[0] in players else -1
        return seq, -1 if p[1] is None else p[1]

    team_holds, holds, out = {}, {}, []
    for name, number in sorted(proposals, key=turn):
        seq, team = players.get(name, (None, None))
        if team is not None and team_holds.get((team, number), seq) != seq:
            why = "dorsal_compartido"
        elif number is None:
            why = "dorsal_nulo"
        elif not 1 <= number <= 99:
            why = "dorsal_fuera_de_rango"
        elif seq in holds:
            why = "jugador_repetido"
        elif seq is None:
            why = "jugador_desconocido"
        else:
            why = None
            holds[seq] = number
            if team is not None:
                team_holds[team, number] = seq
        out.append((name, number, why))
    return sorted(out, key=repr), holds
