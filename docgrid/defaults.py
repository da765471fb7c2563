"""Defaults shared across jobs."""

from datetime import date

# Default insertion date for loaded rows. It is fixed so that results do not
# depend on the system clock; the CLI passes today's date instead.
RUN_DATE = date(2024, 12, 16)

# Extraction rule for documents that do not specify one, and the target table for its trades.
DEFAULT_RULE = "padrao"
TRADES_TABLE = "fatura_padrao"

# Columns of the trades table: trade fields followed by note header fields.
TRADE_CELLS = (
    "cv",
    "mercadoria",
    "vcto",
    "qtde",
    "preco",
    "tipo",
    "valor",
    "dc",
    "taxa",
)
HEADER_CELLS = ("nr_nota", "folha", "data_pregao", "conta")
CELLS = TRADE_CELLS + HEADER_CELLS

# Amount columns in a note's summary table.
TOTALS = ("debitos", "creditos", "taxas", "liquido")
