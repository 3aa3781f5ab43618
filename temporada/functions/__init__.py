"""Column-level building blocks: season, category filters, seller names, statuses."""

from temporada.functions.filters import category_predicate, filter_in, filter_like
from temporada.functions.season import Season, season_setting
from temporada.functions.seller import UNASSIGNED, login_is_usable, seller_name
from temporada.functions.status import adoption_status, transition_label

__all__ = [
    "Season",
    "UNASSIGNED",
    "adoption_status",
    "category_predicate",
    "filter_in",
    "filter_like",
    "login_is_usable",
    "season_setting",
    "seller_name",
    "transition_label",
]
