"""File layouts for the lender's three delimited extracts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

EXTRACT_ENCODING = "ISO-8859-1"


class HeaderError(ValueError):
    """Raised when a file's header cannot be mapped to the expected columns."""


def column_names(header: Sequence[str]) -> list[str]:
    """Normalize header fields: trim, lowercase and replace spaces with underscores.

    Raises ``HeaderError`` if the normalized names contain duplicates.
    """
    names = [raw_name.strip().lower().replace(" ", "_") for raw_name in header]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise HeaderError(f"the header repeats {duplicates}")
    return names


@dataclass(frozen=True)
class FileLayout:
    """Format and columns of one extract type. Column names are given in normalized form."""

    kind: str
    file_name: str
    separator: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """All required and optional columns of this layout."""
        return self.required + self.optional

    def bind(self, header: Sequence[str]) -> list[str]:
        """Normalize a header to column names, which must be unique and include all ``required``."""
        names = column_names(
            [self.aliases.get(name, name) for name in column_names(header)]
        )
        missing_columns = sorted(set(self.required).difference(names))
        if missing_columns:
            raise HeaderError(f"the {self.kind} header lacks {missing_columns}")
        return names


# The file names, separators and columns that the lender's systems use.
OBLIGATIONS = FileLayout(
    kind="obligations",
    file_name="EVOLUCION.txt",
    separator="\t",
    required=(
        "identificacion",
        "obligacion",
        "saldo_capital_mes",
        "pago_minimo",
        "dias_mora",
        "estado_cliente",
    ),
    optional=("producto", "observacion"),
    amounts=("saldo_capital_mes", "pago_minimo", "dias_mora"),
)
PAYMENTS = FileLayout(
    kind="payments",
    file_name="PAGOS.txt",
    separator="|",
    required=("cuenta", "pagos", "estado_pago"),
    optional=("canal",),
    amounts=("pagos",),
)
PHONES = FileLayout(
    kind="phones",
    file_name="TELEFONOS.txt",
    separator="\t",
    required=("identificacion", "telefono"),
    optional=("fuente",),
    aliases={"telefono_1": "telefono"},
)
LAYOUTS = (OBLIGATIONS, PAYMENTS, PHONES)
