"""Predictive models that complement the gold tables: repeat purchases, cancellation risk and sales forecasts."""
