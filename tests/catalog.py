"""A small hand-made catalog whose expected numbers are worked out by hand.

Three models in two projects; ``retail`` lists three explores (one of which
fails with 404), ``finance`` one, ``sandbox`` none.
"""

from builders import listing_rows, response_rows

LISTING = listing_rows([
    ("retail", "shop", ["orders", "people", "broken"]),
    ("finance", "shop", ["orders"]),
    ("sandbox", "lab", []),
])


def _f(name, category, ftype, view, original, **kw):
    return {"name": name, "category": category, "type": ftype, "view": view, "original_view": original, **kw}


RETAIL_ORDERS = {"name": "orders", "project_name": "shop", "view_name": "orders", "fields": {
    "dimensions": [
        _f("orders.id", "dimension", "number", "orders", "orders", primary_key=True, tags=["key", "core"],
           times_used=10),
        _f("orders.placed_date", "dimension", "date_date", "orders", "orders", dimension_group="orders.placed",
           is_timeframe=True, times_used=4),
        _f("people.id", "dimension", "number", "people", "people", times_used=5),
    ],
    "measures": [
        _f("orders.count", "measure", "count", "orders", "orders", sql=None, field_group_label=None, times_used=20),
        _f("turtle::map", "measure", "turtle_look", "", "orders", project_name=None, times_used=0),
    ]}}

RETAIL_PEOPLE = {"name": "people", "project_name": "shop", "view_name": "people", "fields": {
    "dimensions": [
        _f("people.id", "dimension", "number", "people", "people", times_used=7),
        _f("referrer.id", "dimension", "number", "referrer", "people", hidden=True),
    ],
    "measures": [],
    "filters": [_f("people.area", "filter", "string", "people", "people", is_filter=True, times_used=1)]}}

FINANCE_ORDERS = {"name": "orders", "project_name": "shop", "view_name": "orders", "hidden": True, "fields": {
    "dimensions": [
        _f("orders.id", "dimension", "number", "orders", "orders", times_used=3),
        _f("people.id", "dimension", "number", "people", "people", times_used=0),
    ],
    "parameters": [_f("orders.currency", "parameter", "string", "orders", "orders", times_used=2)]}}

RESPONSES = response_rows([
    ("retail", "orders", 200, RETAIL_ORDERS),
    ("retail", "people", 200, RETAIL_PEOPLE),
    ("retail", "broken", 404, '{"message": "Not found"}'),
    ("finance", "orders", 200, FINANCE_ORDERS),
])
