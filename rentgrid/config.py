"""Fixed values of the listing domain.

Everything that a deployment may want to change (portal hosts, card
selectors, landmarks, exchange rate, retention, default search ranges) lives
here as plain data and is passed to operators as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text written where a card field is missing.
MISSING = "Sem info"

# Currency labels; an empty currency choice in a search stands for all four.
PESO = "$"
DOLLAR = "USD"
DEFAULT_CURRENCIES = ("$", "USD", "Sem info", "Consultar precio")

# Fees and rent in different currencies are combined at this rate (pesos per dollar).
EXCHANGE_RATE = 1000.0

# Capture stamps are wall-clock times of the portals' region.
LOCAL_TZ = "America/Sao_Paulo"

# Distance written when a listing has no usable coordinates.
NO_DISTANCE = 9999.0

# Assumed number of cards on a full result page.
CARDS_PER_PAGE = 20

# Country appended to every geocoder query.
COUNTRY = "Argentina"

# The city whose searches get landmark distance limits.
LANDMARK_CITY = "rosario"

# Landmarks of the landmark city: (name, latitude, longitude).
LANDMARKS = (
    ("unr", -32.94002703733129, -60.66512777075645),
    ("hospital_provincial", -32.95532893189587, -60.629488104849905),
    ("hospital_baigorria", -32.855384310532656, -60.704628940365566),
    ("hospital_ninos", -32.96587782771106, -60.65125791535292),
    ("hospital_carrasco", -32.94595943742149, -60.679916866738836),
)

# Search-request range column for each landmark distance column.
DISTANCE_RANGES = (
    ("distancia_unr", "dist_unr"),
    ("distancia_hospital_provincial", "dist_provincial"),
    ("distancia_hospital_baigorria", "dist_baigorria"),
    ("distancia_hospital_ninos", "dist_ninos"),
    ("distancia_hospital_carrasco", "dist_carrasco"),
)
DISTANCE_DEFAULT = (0.0, 100.0)

# Listing column, search-request range column and default (lo, hi) of each range filter.
VALUE_RANGES = (
    ("area_util", "area", (0.0, 999.0)),
    ("banheiros", "bathrooms", (0.0, 100.0)),
    ("ambientes", "rooms", (0.0, 100.0)),
    ("dormitorios", "bedrooms", (0.0, 100.0)),
    ("aluguel_valor", "rent", (0.0, 999999.0)),
    ("expensas_valor", "fees", (0.0, 999999.0)),
)

# Extra location choices offered besides gazetteer names.
EXTRA_LOCATIONS = ("buenos-aires", "mendoza")


@dataclass(frozen=True)
class Sel:
    """A CSS-like element test: tag name plus class token, exact class or attributes."""

    tag: str | None = None
    cls: str | None = None          # class list contains this token
    class_eq: str | None = None     # class attribute equals this text
    attrs: tuple = ()               # ((name, value), ...) each attribute equals value


@dataclass(frozen=True)
class Portal:
    """Where a portal lives and how its result pages are laid out."""

    base: str
    origin: str
    url_pattern: str       # Java regex: group 1 type, group 2 city, group 3 text holding the page
    page_url: str          # format_string template: tipo, cidade, page
    first_page: int | None  # page number of a URL that names none
    header: tuple          # path of Sel to the results header
    container: Sel         # first element holding the cards
    card: Sel | None       # None: each direct child element is a card
    fields: dict = field(default_factory=dict)
    cards_need_results: bool = False  # pages announcing no results are not searched for cards


# Portal A: cards are the children of the listing container.
PORTAL_A = Portal(
    base="portal_a",
    origin="https://www.portal-a.example",
    url_pattern=r"^https?://www\.portal-a\.example/(.*?)/alquiler/(.*?)\?(.*)",
    page_url="https://www.portal-a.example/%s/alquiler/%s?pagina-%d",
    first_page=None,
    header=(Sel("p", cls="listing-header__results"),),
    container=Sel("div", cls="listing__items"),
    card=None,
    cards_need_results=True,
    fields={
        "link": (Sel("a"),),
        "counter": (Sel("div", cls="counter-box"),),
        "photos": (Sel("ul", cls="card__photos"),),
        "rent": (Sel("span", cls="card__currency"),),
        "fees": (Sel("span", cls="card__expenses"),),
        "address": (Sel("p", cls="card__address"),),
        "location": (Sel("p", class_eq="card__title--primary show-mobile"),),
        "agent": (Sel("div", cls="card__agent"), Sel("img")),
        "points": (Sel("p", cls="card__points"),),
        "description": (Sel("p", cls="card__info"),),
        "title": (Sel("h2", cls="card__title"),),
        "features": (Sel("ul", cls="card__main-features"),),
        "contact": (Sel("div", cls="card-contact-group"), Sel("span")),
    },
)

# Portal Z: cards are posting divs anywhere inside the postings container.
PORTAL_Z = Portal(
    base="portal_z",
    origin="https://www.portal-z.example",
    url_pattern=r"^https?://www\.portal-z\.example/(.*?)-alquiler-(.*?)(-pagina.*|).html",
    page_url="https://www.portal-z.example/%s-alquiler-%s-pagina-%d.html",
    first_page=1,
    header=(Sel("h1", class_eq="sc-1oqs0ed-0 cvTPma"),),
    container=Sel("div", cls="postings-container"),
    card=Sel("div", attrs=(("data-qa", "posting PROPERTY"),)),
    fields={
        "rent": (Sel("div", attrs=(("data-qa", "POSTING_CARD_PRICE"),)),),
        "discount": (Sel("div", class_eq="sc-12dh9kl-5 foYfuB"),),
        "fees": (Sel("div", attrs=(("data-qa", "expensas"),)),),
        "address": (Sel("div", class_eq="sc-ge2uzh-0 eWOwnE postingAddress"),),
        "location": (Sel("h2", attrs=(("data-qa", "POSTING_CARD_LOCATION"),)),),
        "highlight": (Sel("div", class_eq="sc-i1odl-10 goAqQX"),),
        "features": (Sel("h3", attrs=(("data-qa", "POSTING_CARD_FEATURES"),)),),
        "title": (Sel("h2", class_eq="sc-i1odl-11 kvKUxE"),),
        "description": (Sel("h3", attrs=(("data-qa", "POSTING_CARD_DESCRIPTION"),)),),
        "owner": (Sel("span", class_eq="sc-hlm4rl-4 ihiYoF"),),
        "publisher": (Sel("img", attrs=(("data-qa", "POSTING_CARD_PUBLISHER"),)),),
    },
)

PORTALS = {PORTAL_A.base: PORTAL_A, PORTAL_Z.base: PORTAL_Z}

# Icon class of each portal A feature column, in output order.
A_FEATURE_ICONS = (
    ("area_util", "icono-superficie_cubierta"),
    ("antiguidade", "icono-antiguedad"),
    ("banheiros", "icono-cantidad_banos"),
    ("tipo_banheiro", "icono-tipo_baño"),
    ("ambientes", "icono-cantidad_ambientes"),
    ("dormitorios", "icono-cantidad_dormitorios"),
    ("orientacao", "icono-orientacion"),
    ("garagens", "icono-ambiente_cochera"),
    ("estado_propriedade", "icono-estado_propiedad"),
    ("tipo_local", "icono-tipo_local"),
)

# Keyword of each portal Z feature column (case-sensitive substring).
Z_FEATURE_KEYWORDS = (
    ("ambientes", "amb"),
    ("dormitorios", "dorm"),
    ("banheiros", "baño"),
    ("garagens", "coch"),
)
Z_AREA_KEYWORD = "m²"
