"""Pure Python reference implementation of the import rules, applied one file or line at a time."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tillscope.model import AMOUNT, ID, TABLES, TEXT, Table


def _parse_field(text: str, field_type: str) -> object:
    if text == "\\N":
        return None
    if field_type == TEXT:
        return text
    if field_type in (ID, AMOUNT):
        if not re.fullmatch(
            r"-?\d+" if field_type == ID else r"-?\d+(\.\d+)?", text, re.ASCII
        ):
            raise ValueError(text)
        if field_type == ID and -(2**63) <= int(text) < 2**63:
            return int(text)
        if field_type == AMOUNT and abs(Decimal(text)) < Decimal(
            "99999999999999.99995"
        ):
            return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        raise ValueError(text)
    date_format = "%Y-%m-%d" if re.match(r"\d{4}-\d\d-\d\d ", text) else "%d.%m.%Y"
    return datetime.strptime(
        text, f"{date_format} %H:%M:%S" + (".%f" if "." in text[-7:] else "")
    )


def _is_valid(row: tuple, table: Table) -> bool:
    format_validators = {
        "name_case": lambda text: not any(
            word[0].islower() or any(map(str.isupper, word[1:]))
            for word in re.findall(r"[^\W_]+", text)
        ),
        "email": lambda text: re.fullmatch(r"(?ai)[\w.+%-]+@[a-z\d.-]+\.[a-z]+", text),
        "phone": lambda text: re.fullmatch(r"(?a)\+7\d{10}", text),
        None: lambda text: True,
    }
    for value, field in zip(row, table.fields):
        if value is None and field.required:
            return False
        if isinstance(value, str) and (
            len(value) > 255 or not format_validators[field.shape](value)
        ):
            return False
    return True


class ReferenceDatabase:
    """In-memory tables that load each batch of lines atomically."""

    def __init__(self, tables: dict[str, list[tuple]]):
        self.rows = {name: list(tables.get(name, [])) for name in TABLES}
        self.keys = {name: {row[0] for row in rows} for name, rows in self.rows.items()}

    def append(self, table_name: str, lines: list[tuple]) -> str:
        if table_name not in TABLES:
            return "malformed"
        table = TABLES[table_name]
        try:
            rows = [
                tuple(
                    _parse_field(text, field.type)
                    for text, field in zip(
                        raw.split(separator), table.fields, strict=True
                    )
                )
                for *_, separator, _, raw in lines
            ]
        except ValueError:
            return "malformed"
        keys = {row[0] for row in rows}
        if not all(_is_valid(row, table) for row in rows):
            return "invalid_value"
        if table.keyed and (len(keys) < len(rows) or keys & self.keys[table_name]):
            return "duplicate_key"
        if table.parent:
            foreign_keys = {
                row[table.columns.index(table.foreign_key)] for row in rows
            } - {None}
            if not foreign_keys <= self.keys[table.parent.name]:
                return "missing_parent"
        self.rows[table_name] += rows
        self.keys[table_name] |= keys
        return "loaded"

    def _in_order(self, inbox: list[tuple], unit: int) -> list[tuple]:
        batches = defaultdict(list)
        for line in inbox:
            batches[line[2], line[unit]].append(line)
        load_order = {name: position for position, name in enumerate(TABLES)}
        return sorted(
            batches.items(),
            key=lambda item: (load_order.get(item[0][0], 0), item[0][1]),
        )

    def import_files(self, inbox: list[tuple]) -> list[tuple]:
        return [
            (name, file_id, len(lines), self.append(name, lines))
            for (name, file_id), lines in self._in_order(inbox, unit=1)
        ]

    def import_lines(self, inbox: list[tuple]) -> list[tuple]:
        return [
            (line_id, name, self.append(name, lines))
            for (name, line_id), lines in self._in_order(inbox, unit=0)
        ]
