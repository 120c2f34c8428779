"""Subscription analytics: plans, plan changes, growth, churn and related support ticket volume."""
