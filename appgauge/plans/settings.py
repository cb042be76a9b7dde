"""Dates, experiment arms and random seed for the predefined analyses."""

from datetime import date

from appgauge.parameters import Arms, Period

RUN_DATE = date(2024, 6, 30)
YESTERDAY = Period.before(RUN_DATE)
PAST_WEEK = Period.before(RUN_DATE, 7)

AA_PERIOD = Period(date(2024, 5, 24), date(2024, 5, 30))
AA_ARMS = Arms(control=2, treatment=3)
AB_PERIOD = Period(date(2024, 5, 31), date(2024, 6, 6))
AB_ARMS = Arms(control=1, treatment=2)
RETEST_PERIOD = Period(date(2024, 7, 1), date(2024, 7, 7))

CAMPAIGN_DATE = date(2024, 6, 13)
AUDIENCE_DROP_DATE = date(2024, 6, 22)

HOLDOUT_WEEK = Period(date(2024, 6, 24), date(2024, 6, 30))
SEED = 42
