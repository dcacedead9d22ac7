"""End-to-end orchestration of the notice tracker."""
