"""Label codes shared by catalogs, models and reports."""

DEMOCRATIC = 0.0
REPUBLICAN = 1.0
INDEPENDENT = 2.0
OTHER = 3.0

PARTIES = (DEMOCRATIC, REPUBLICAN)

LABEL_NAMES = {
    DEMOCRATIC: "democratic",
    REPUBLICAN: "republican",
    INDEPENDENT: "independent",
    OTHER: "other",
}
