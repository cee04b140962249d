"""Typed card fields from the raw strings the page reader located.

Each rule is Spark SQL text over the raw card columns (``*_sql`` functions);
the Column functions wrap that text with ``F.expr``, and the layer builders
apply whole dictionaries of rules in one ``selectExpr``. Rules are written per
portal, so a one-portal projection carries no branches for the other portal;
the two-portal forms switch on ``base``. Missing elements give the sentinels
the layers use: ``Sem info`` for text, 0.0 for numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentgrid.config import (
    A_FEATURE_ICONS,
    DOLLAR,
    EXCHANGE_RATE,
    MISSING,
    PESO,
    PORTAL_A,
    PORTAL_Z,
    Z_AREA_KEYWORD,
    Z_FEATURE_KEYWORDS,
)
from rentgrid.functions.sqltext import digits_number, leading_integer, leading_integer_or_null, lit, strip

A, Z = PORTAL_A.base, PORTAL_Z.base
M = lit(MISSING)
WS_RUN = r"\s+"
LOGO = r"(?Ud)logo_(\w.*)_"
WA_LINK = r"https://wa\.me/[0-9]+"


def _present_or(raw: str, value: str, default: str) -> str:
    return f"CASE WHEN {raw} IS NOT NULL THEN {value} ELSE {default} END"


def _label(e: str) -> str:
    return f"CASE WHEN {e} = 'Pesos' THEN {lit(PESO)} ELSE {e} END"


# ---------------------------------------------------------------- rent and fees


def rent_currency_sql(portal: str) -> str:
    text = "rent_text" if portal == A else strip("regexp_replace(rent_text, '[0-9.]', '')")
    label = _label(text)
    label = f"CASE WHEN lower({label}) LIKE '%consultar%' THEN {M} ELSE {label} END"
    return _present_or("rent_text", label, M)


def rent_amount_sql(portal: str) -> str:
    return digits_number(strip("rent_after_text")) if portal == A else digits_number("rent_text")


def fee_currency_sql(portal: str) -> str:
    if portal == A:
        value = f"CASE WHEN contains({strip('fees_text')}, '$') THEN {lit(PESO)} ELSE {M} END"
    else:
        value = _label(strip("regexp_replace(replace(fees_text, 'Expensas', ''), '[0-9.]', '')"))
    return _present_or("fees_text", value, M)


def fee_amount_sql(portal: str) -> str:
    return digits_number("fees_text")


def total_rent_sql(rent_cur="aluguel_moeda", rent="aluguel_valor", fee_cur="expensas_moeda",
                   fee="expensas_valor", rate: float = EXCHANGE_RATE) -> str:
    """Monthly total: same currency adds; a dollar rent adds fees/rate, a peso
    rent adds fees*rate; other combinations give 0.0."""
    return (
        f"CASE WHEN {rent_cur} = {fee_cur} THEN {rent} + {fee} "
        f"WHEN {rent_cur} = {lit(DOLLAR)} THEN {rent} + {fee} / {rate!r}D "
        f"WHEN {rent_cur} = {lit(PESO)} THEN {rent} + {fee} * {rate!r}D "
        f"ELSE 0.0D END"
    )


def rent_fields_sql(portal: str) -> dict[str, str]:
    return {
        "aluguel_moeda": rent_currency_sql(portal),
        "aluguel_valor": rent_amount_sql(portal),
        "expensas_moeda": fee_currency_sql(portal),
        "expensas_valor": fee_amount_sql(portal),
    }


# ---------------------------------------------------------------- features


def _icon_texts(icon: str) -> str:
    """Texts of the portal A features whose icon classes include ``icon``."""
    classes = "coalesce(get(feature_icons, i), '')"
    # The plain search comes first: it rules out most features without splitting their classes.
    return (
        f"filter(feature_texts, (t, i) -> contains({classes}, {lit(icon)}) "
        f"AND array_contains(split({classes}, {lit(WS_RUN)}), {lit(icon)}))"
    )


def features_a_sql() -> dict[str, str]:
    """Portal A features by icon class (first feature carrying each icon)."""
    out = {}
    for name, icon in A_FEATURE_ICONS:
        if name in ("area_util", "banheiros", "garagens"):
            value = leading_integer("t")
        elif name == "antiguidade":
            value = f"CASE WHEN lower(t) LIKE '%estrenar%' THEN 0.0D ELSE {leading_integer('t')} END"
        elif name == "ambientes":
            value = f"CASE WHEN lower(t) LIKE '%mono%' THEN 1.0D ELSE {digits_number('t')} END"
        elif name == "dormitorios":
            value = f"CASE WHEN lower(t) LIKE '%mono%' THEN 1.0D ELSE {leading_integer('t')} END"
        else:
            out[name] = f"coalesce({strip(f'get({_icon_texts(icon)}, 0)')}, {M})"
            continue
        out[name] = f"coalesce(get(transform({_icon_texts(icon)}, t -> {value}), 0), 0.0D)"
    return out


def _keyword_value(keyword: str, mono: bool) -> str:
    """Leading integer of the first feature containing ``keyword``; 0.0 when
    none matches or any match has no number."""
    number = leading_integer_or_null("t")
    if mono:
        number = f"CASE WHEN lower(t) LIKE '%mono%' THEN 1.0D ELSE {number} END"
    values = f"transform(filter(feature_texts, t -> contains(t, {lit(keyword)})), t -> {number})"
    # As the only element of an array, the values are worked out once for both uses.
    first = f"transform(array({values}), n -> CASE WHEN NOT exists(n, v -> v IS NULL) THEN get(n, 0) END)"
    return f"coalesce(get({first}, 0), 0.0D)"


def features_z_sql() -> dict[str, str]:
    """Portal Z features by keyword."""
    area_text = f"get(filter(feature_texts, t -> contains(t, {lit(Z_AREA_KEYWORD)})), 0)"
    area = f"coalesce({leading_integer_or_null(area_text)}, 0.0D)"
    out = {"area_total": area, "area_util": area}
    for name, keyword in Z_FEATURE_KEYWORDS:
        out[name] = _keyword_value(keyword, mono=(name == "ambientes"))
    return out


# ---------------------------------------------------------------- address, publisher


def address_sql(portal: str) -> str:
    value = f"replace(lower({strip('address_text')}), ' al', '')" if portal == A else strip("address_text")
    return _present_or("address_text", value, M)


def neighbourhood_sql(portal: str) -> str:
    """Text before the first comma of the location; ``Sem info`` when empty."""
    head = f"regexp_extract({strip('location_text')}, '^([^,]+)', 1)"
    if portal != A:
        head = strip(head)
    return f"CASE WHEN coalesce({head}, '') = '' THEN {M} ELSE {head} END"


def publisher_sql(portal: str) -> str:
    if portal == A:
        return f"coalesce(lower({strip('agent_text')}), {M})"
    logo = f"regexp_extract(publisher_src, {lit(LOGO)}, 1)"
    logo = f"CASE WHEN {logo} = '' THEN NULL ELSE replace({logo}, '-', ' ') END"
    return f"coalesce(CASE WHEN agent_text IS NOT NULL THEN {strip('agent_text')} ELSE {logo} END, {M})"


# ---------------------------------------------------------------- photos, links, text


def photo_count_sql() -> str:
    return "coalesce(try_cast(regexp_extract(counter_text, '/([0-9]+)', 1) AS DOUBLE), 0.0D)"


def photo_list_sql() -> str:
    return f"CASE WHEN coalesce(photos_found AND photos_all_img, false) THEN photo_srcs ELSE array({M}) END"


def listing_url_sql(portal: str) -> str:
    if portal == A:
        value = f"CASE WHEN link_found AND href IS NOT NULL THEN concat({lit(PORTAL_A.origin)}, href) END"
    else:
        value = f"CASE WHEN href IS NOT NULL THEN concat({lit(PORTAL_Z.origin)}, {strip('href')}) END"
    return f"coalesce({value}, {M})"


def whatsapp_sql(portal: str) -> str:
    if portal != A:
        return "CAST(NULL AS STRING)"
    link = f"regexp_extract(contact_href, {lit(WA_LINK)}, 0)"
    return f"CASE WHEN coalesce({link}, '') = '' THEN {M} ELSE {link} END"


def stripped_or_missing_sql(raw: str) -> str:
    return f"coalesce({strip(raw)}, {M})"


def card_text_sql(portal: str) -> dict[str, str]:
    is_a = portal == A
    return {
        "titulo": stripped_or_missing_sql("title_text"),
        "descricao": stripped_or_missing_sql("description_text"),
        "desconto_aluguel": "CAST(NULL AS STRING)" if is_a else stripped_or_missing_sql("discount_text"),
        "destaque": "CAST(NULL AS STRING)" if is_a else stripped_or_missing_sql("highlight_text"),
        "card_points": digits_number("points_text") if is_a else "CAST(NULL AS DOUBLE)",
    }


def all_fields_sql(portal: str) -> dict[str, str]:
    """Every bronze field of one portal as SQL text over the raw card columns."""
    cols = dict(rent_fields_sql(portal))
    text = card_text_sql(portal)
    cols.update(
        endereco=address_sql(portal),
        bairro=neighbourhood_sql(portal),
        imobiliaria=publisher_sql(portal),
        url=listing_url_sql(portal),
        titulo=text["titulo"],
        descricao=text["descricao"],
    )
    if portal == A:
        cols.update(features_a_sql())
        cols.update(num_fotos=photo_count_sql(), fotos=photo_list_sql(), wsp=whatsapp_sql(portal),
                    card_points=text["card_points"])
    else:
        cols.update(features_z_sql())
        cols.update(desconto_aluguel=text["desconto_aluguel"], destaque=text["destaque"])
    return cols


def select_sql(cols: dict[str, str]) -> list[str]:
    """``selectExpr`` arguments for a dictionary of named SQL rules."""
    return [f"{expr} AS `{name}`" for name, expr in cols.items()]


# ---------------------------------------------------------------- Column forms (both portals)


def _both(fn) -> str:
    return f"CASE WHEN base = {lit(A)} THEN {fn(A)} ELSE {fn(Z)} END"


def rent_fields() -> dict[str, Column]:
    return {n: F.expr(_both(lambda p, n=n: rent_fields_sql(p)[n])) for n in rent_fields_sql(A)}


def total_rent(**kw) -> Column:
    return F.expr(total_rent_sql(**kw))


def features_a() -> dict[str, Column]:
    return {n: F.expr(e) for n, e in features_a_sql().items()}


def features_z() -> dict[str, Column]:
    return {n: F.expr(e) for n, e in features_z_sql().items()}


def address() -> Column:
    return F.expr(_both(address_sql))


def neighbourhood() -> Column:
    return F.expr(_both(neighbourhood_sql))


def publisher() -> Column:
    return F.expr(_both(publisher_sql))


def photo_count() -> Column:
    return F.expr(photo_count_sql())


def photo_list() -> Column:
    return F.expr(photo_list_sql())


def listing_url() -> Column:
    return F.expr(_both(listing_url_sql))


def whatsapp() -> Column:
    return F.expr(_both(whatsapp_sql))


def card_text() -> dict[str, Column]:
    return {n: F.expr(_both(lambda p, n=n: card_text_sql(p)[n])) for n in card_text_sql(A)}
