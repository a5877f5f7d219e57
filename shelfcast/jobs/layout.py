"""Default directory layout for job outputs."""

from __future__ import annotations


class OutputFolder:
    """The standard paths under one output folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.sales = f"{self.root}/sales"
        self.panel = f"{self.root}/tables/panel"
        self.panel_state = f"{self.root}/tables/panel_state"
        self.weather = f"{self.root}/tables/weather_readings"
        self.features = f"{self.root}/tables/features"
        self.segments = f"{self.root}/tables/segments"
        self.reorder_plan = f"{self.root}/tables/reorder_plan"
        self.risk_labels = f"{self.root}/tables/risk_labels"
        self.stock_positions = f"{self.root}/tables/stock_positions"
        self.stockout_alerts = f"{self.root}/tables/stockout_alerts"
        self.demand_model = f"{self.root}/models/demand"
        self.stockout_model = f"{self.root}/models/stockout"
        self.recommendations = f"{self.root}/recommendations"
        self.daily_orders = f"{self.root}/daily_orders"
        self.reports = f"{self.root}/reports"
        self.stream_checkpoints = f"{self.root}/stream_checkpoints"
