"""Listing history, and record linkage of listings that belong to the same product or business."""
