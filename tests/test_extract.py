"""Card extraction from saved pages and the folding of feature texts."""

from __future__ import annotations

import pytest


def card(titulo="Loft Del Puerto", barrio="Muelle Viejo", features=("39 m2",), precio="$ 1.111.000", href="/ver/M77Q"):
    """A made-up card: specifications and price first, the linked photo last."""
    specs = "".join(f"<li><div class='pt-main-specs--feature'>{f}</div></li>" for f in features)
    return (f"<section><div class='promo property-card__container'><ul>{specs}</ul><div class='property-card__detail-price'>{precio}</div>"
            f"<div class='property-card__detail-title'><h2>{titulo}</h2></div>"
            f"<div class='property-card__detail-top__left'><div>{barrio} | Puerto Claro</div></div>"
            f"<a href='{href}'><img src='{href}.webp' alt='Ventanas al mar'></a></div></section>")


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"alquileres/2026-01-05/pagina_{i}.html", h) for i, h in enumerate(htmls)],
                                 "page_id bigint, path string, html string")


def test_extraction_runs_from_another_directory(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    from rentlake.plans import lake
    assert lake.extract_listings(spark, sf0001).count() > 0
