"""Admissions data marts: sixteen from the CRM and eight from the online application form (OA).

Each mart is built by a function that transforms entities into a DataFrame. Its job publishes and returns the mart.
"""
