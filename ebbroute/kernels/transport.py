"""Auction algorithm for the transportation problem of one tile (Bertsekas, 1989).

All unassigned people bid simultaneously for the city with the lowest distance plus price. A city
over capacity keeps its highest bids and sets its price to the lowest accepted bid. Bids are
multiples of epsilon, so every assignment is within 2 * epsilon of its best option. Epsilon scaling
then closes the duality gap.
"""

from __future__ import annotations

import numpy as np

from ebbroute.kernels.allocation import admit_claims, iter_distance_batches

_FIRST_STEPS = 32
_REFINEMENT = 4

# Costs within this fraction of the penalty count as equal, so that a zero-cost plan is accepted.
RESOLUTION = 1e-12


class Auction:
    """Auction solver that assigns people to cities with limited capacity.

    `places` and `cities` use the input format of `iter_distance_batches`. Each unassigned person
    costs `penalty`.
    """

    def __init__(
        self,
        places: np.ndarray,
        people: np.ndarray,
        cities: np.ndarray,
        capacity: np.ndarray,
        reach: float,
        penalty: float,
    ):
        self.places = places
        self.people = people
        self.cities = cities
        self.room = capacity
        self.reach, self.penalty = reach, penalty

    def solve(self, tolerance: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the dual prices and the flows (place, city, distance, amount).

        The prices certify that the flows are optimal to within the relative `tolerance`.
        """
        all_places = np.arange(len(self.people))
        population = self.people.sum()
        price = np.zeros(len(self.room))
        eps = self.penalty / _FIRST_STEPS
        discount = 0.0
        while True:
            price, flows = self._bid(np.floor((price - discount).clip(0) / eps), eps)
            price, (_, city, distance, amount) = price * eps, flows
            cost = amount @ distance + (population - amount.sum()) * self.penalty
            dual_bound = (
                self.people @ self._options(all_places, price, 1.0)[2]
                - self.room @ price
            )
            if (
                cost <= (1 + tolerance) * dual_bound
                or eps < RESOLUTION * self.penalty / 8
            ):
                return price, flows
            # Bidding only raises prices, so an overpriced city needs a lower starting price to fill.
            unsold_value = price @ (self.room - np.bincount(city, amount, len(price)))
            if unsold_value > 2 * eps * population:
                discount *= 2
            else:
                eps, discount = eps / _REFINEMENT, 2 * eps

    def _options(self, places: np.ndarray, price: np.ndarray, eps: float) -> tuple:
        """Return each place's best city, its distance, and the two lowest costs.

        Costs are in units of `eps` and are capped at the penalty for remaining unassigned.
        """
        best_city = np.zeros(len(places), np.int64)
        best_dist = np.zeros(len(places))
        best_cost, second_cost = np.full((2, len(places)), np.inf)
        for rows, nearby, distances in iter_distance_batches(
            self.places[places], self.cities, self.reach
        ):
            costs = distances / eps + price[nearby]
            best_idx = np.arange(len(costs)), costs.argmin(axis=1)
            best_city[rows], best_dist[rows] = nearby[best_idx[1]], distances[best_idx]
            best_cost[rows], costs[best_idx] = costs[best_idx], np.inf
            second_cost[rows] = costs.min(axis=1)
        return (
            best_city,
            best_dist,
            *np.minimum([best_cost, second_cost], self.penalty / eps),
        )

    def _bid(
        self, price: np.ndarray, eps: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run bidding rounds from `price`, in units of `eps`, until pending demand is negligible."""
        pending = self.people.copy()
        bidder_idx = np.full(len(self.people), -1)
        claims = [np.zeros(0, dtype) for dtype in (int, int, float, int, float)]
        while pending.sum() * self.penalty > eps * self.people.sum():
            active = np.flatnonzero(pending)
            best_city, best_dist, best_cost, second_cost = self._options(
                active, price, eps
            )
            will_bid = best_cost < self.penalty / eps

            # Each bidder also rebids on its existing claims, and merges any claim on its best city
            # into the new one.
            place, city, distance, amount, bid = claims
            bidder_idx[active] = np.arange(len(active))
            held = np.flatnonzero(bidder_idx[place] >= 0)
            owner = bidder_idx[place[held]]
            to_merge = (city[held] == best_city[owner]) & will_bid[owner]
            bid[held] = np.maximum(
                np.ceil(best_cost[owner]) - np.ceil(distance[held] / eps) + 1, bid[held]
            )
            pending[place[held[to_merge]]] += amount[held[to_merge]]
            amount[held[to_merge]] = 0
            new_bid = np.ceil(second_cost) - np.ceil(best_dist / eps)
            new_claims = [
                col[will_bid]
                for col in (active, best_city, best_dist, pending[active], new_bid)
            ]
            new_claims[-1] = np.maximum(new_claims[-1], price[best_city[will_bid]]) + 1
            existing = (col[amount > 0] for col in claims)
            claims = place, city, distance, amount, bid = [
                *map(np.append, existing, new_claims)
            ]
            pending[active], bidder_idx[active] = 0, -1

            has_new_bid = np.zeros(len(price), bool)
            has_new_bid[best_city[will_bid]] = True
            order = np.flatnonzero(has_new_bid[city])
            order = order[np.lexsort((-bid[order], city[order]))]
            admitted, is_last = admit_claims(city[order], amount[order], self.room)
            price[city[order[is_last]]] = bid[order[is_last]]
            np.add.at(pending, place[order], amount[order] - admitted)
            amount[order] = admitted
        return price, [col[claims[3] > 0] for col in claims[:4]]
