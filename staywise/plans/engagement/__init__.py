"""Product events joined to accounts: cleaning, segmentation, churn testing and dashboard tables.

Events store the customer join key as a string, which must exactly match the account ID's decimal representation.
"""
