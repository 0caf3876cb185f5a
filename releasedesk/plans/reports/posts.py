"""Post formatting helpers shared by all publishers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnotnull, when

from releasedesk.functions.wording import direction_label, fill

# Source attribution for each publisher, shown in posts and charts.
SOURCE_NAMES = {
    "bank": "banco central",
    "survey": "instituto de sondagens",
    "stats": "instituto de estatística",
    "fuel": "associação de importadores de combustíveis",
    "vehicle": "associação de fabricantes de veículos",
    "crime": "secretaria de segurança pública",
}


def format_post(
    publisher: str, symbol: Column, title: Column, text: Column, period: str = "MM/yyyy"
) -> Column:
    """Format a post with a heading for the ``last_date`` period, the text and a source line; null without that date."""
    heading = f"{{symbol}} {{title}}, referência {{last_date:{period}}}"
    body = fill(
        f"{heading}\n\n{{text}}\n\nFonte: {SOURCE_NAMES[publisher]}",
        symbol=symbol,
        title=title,
        text=text,
    )
    return when(isnotnull("last_date"), body)


def rise_or_fall(change: Column) -> Column:
    return direction_label(change, "Alta", "Queda")


def format_change_sentence(change: Column, period_label: str) -> Column:
    """Format a line like ``📉 Queda de -0.30% no mês.``, omitting the direction if the change is null."""
    prefix = when(change.isNull(), "▫️ Variação:").otherwise(
        direction_label(change, "📈 Alta de", "📉 Queda de")
    )
    return fill(
        f"{{opening}} {{change:.2f%}} {period_label}.", opening=prefix, change=change
    )


def format_change_sentences(monthly: Column, annual: Column) -> Column:
    return concat_ws(
        "\n",
        format_change_sentence(monthly, "no mês"),
        format_change_sentence(annual, "em 12 meses"),
    )
