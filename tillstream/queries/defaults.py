"""Default dates and search phrases for the built-in queries, based on the 2024 summer sale."""

from datetime import UTC, date, datetime

OPENING_DAY = date(2024, 5, 19)
SALE_DAY = date(2024, 6, 18)
AS_OF = date(2024, 6, 19)
SALE_NOON = datetime(2024, 6, 18, 4, tzinfo=UTC)

DASHBOARD_DAYS = (1, 7, 30)
ITEM_PHRASE = "岚舟 PRO 手机"
CATEGORY_PHRASE = "手机"
FILM_PHRASE = "red sea"
