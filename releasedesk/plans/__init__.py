"""Jobs for schedules, checks, reports and charts, and the runs that publish them."""
