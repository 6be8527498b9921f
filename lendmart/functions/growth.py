"""Numerical solver for compound growth rates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TOLERANCE = 1e-14


def solve_growth_factor(
    cash_flows: str, future_value: str, most_steps: int = 60
) -> Column:
    """Solve ``sum(amount * g ^ years) = future_value`` for g, given an array of positive cash flows.

    The log of the sum is convex and increasing in ln g, so Newton's method converges from any point above the
    root. The initial guess is the lower of two upper bounds: the solution if every cash flow had the weighted mean
    duration, and the smallest g at which a single cash flow reaches the future value. The job fails if the
    solver does not converge within ``most_steps`` iterations.
    """

    def sum_sql(term: str) -> str:
        return f"aggregate({cash_flows}, 0D, (subtotal, stake) -> subtotal + {term})"

    amount = "stake.amount"
    compounded = "stake.amount * exp(state.rate * stake.years)"
    mean_duration_bound = f"ln({future_value} / {sum_sql(amount)}) * {sum_sql(amount)} / {sum_sql(f'{amount} * stake.years')}"
    single_flow_bound = f"array_min(transform({cash_flows}, stake -> ln({future_value} / {amount}) / stake.years))"
    newton_step = f"""
        reduce(array({sum_sql(compounded)}), state, (_, value) -> IF(
            ln(value / {future_value}) <= {_TOLERANCE},
            struct(state.rate AS rate, true AS is_solved),
            struct(state.rate - ln(value / {future_value}) * value / {sum_sql(f"{compounded} * stake.years")} AS rate,
                   false AS is_solved)))"""
    error_message = f"A growth factor was not found within {most_steps} steps."
    return expr(
        f"""reduce(
            sequence(1, {most_steps}),
            struct(least({mean_duration_bound}, {single_flow_bound}) AS rate, false AS is_solved),
            (state, attempt) -> IF(state.is_solved, state, {newton_step}),
            state -> IF(state.is_solved OR state.rate IS NULL, exp(state.rate), raise_error('{error_message}')))"""
    )
